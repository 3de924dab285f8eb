WITH moves AS (
    SELECT *, lag(department_id) OVER (
        PARTITION BY business_entity_id ORDER BY start_date, department_id) AS from_department_id
    FROM (SELECT DISTINCT business_entity_id, start_date, department_id FROM department_history)
    QUALIFY from_department_id <> department_id
)
SELECT business_entity_id, start_date, department_id, q.course_code, from_department_id,
    min(exam_date) FILTER (exam_date > start_date) AS certified_on,
    (certified_on - start_date)::INT AS days_to_certify
FROM moves
JOIN requirements q USING (department_id)
LEFT JOIN (${certificates}) c
    ON c.business_employee_id = business_entity_id AND c.course_code = q.course_code
WHERE q.is_required
GROUP BY business_entity_id, start_date, department_id, q.course_code, from_department_id
HAVING count(*) FILTER (start_date BETWEEN exam_date AND expiry) = 0
