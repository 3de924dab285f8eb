SELECT h.department_id, course_code,
    count(*) FILTER (certification_expiry_date - DATE '2025-01-01' <= 30) AS within_30,
    count(*) FILTER (certification_expiry_date - DATE '2025-01-01' <= 60) AS within_60,
    count(*) AS within_90, min(certification_expiry_date) AS first_expiry
FROM requests
JOIN employees ON business_entity_id = business_employee_id
LEFT JOIN (${current_department}) h USING (business_entity_id)
WHERE current_flag AND request_status = 'Completed'
    AND certification_expiry_date - DATE '2025-01-01' BETWEEN 0 AND 90
GROUP BY ALL
