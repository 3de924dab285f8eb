WITH RECURSIVE renewals AS (
    SELECT course_code, validity_months, max(certification_expiry_date) AS due, true AS is_first
    FROM requests
    JOIN employees ON business_entity_id = business_employee_id
    JOIN courses USING (course_code)
    WHERE current_flag AND validity_months > 0 AND request_status = 'Completed'
        AND certification_expiry_date >= DATE '2025-01-01'
    GROUP BY business_employee_id, course_code, validity_months
    UNION ALL
    SELECT course_code, validity_months, (due + to_months(least(validity_months, 99)))::DATE, false
    FROM renewals WHERE due <= DATE '2027-12-31'
)
SELECT course_code, date_trunc('month', due)::DATE AS renewal_month, count(*) AS renewal_count,
    count(*) FILTER (is_first) AS first_renewal_count
FROM renewals
WHERE due <= DATE '2027-12-31'
GROUP BY ALL
