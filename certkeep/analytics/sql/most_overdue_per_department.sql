SELECT department_id,
    row_number() OVER (PARTITION BY department_id ORDER BY expiry_date, queue_id)::INT AS place,
    queue_id, business_employee_id, course_code, expiry_date,
    (DATE '2025-01-01' - expiry_date)::INT AS days_lapsed
FROM expiry_queue
ANTI JOIN (
    SELECT * FROM (${labelled_requests}) WHERE compliance_status IN ('In Progress', 'Compliant')
) USING (business_employee_id, course_code)
JOIN (
    SELECT DISTINCT business_entity_id, department_id
    FROM department_history JOIN employees USING (business_entity_id)
    WHERE end_date IS NULL AND current_flag
) ON business_entity_id = business_employee_id
WHERE queue_status IN ('Pending Review', 'Notified')
QUALIFY place <= 10
