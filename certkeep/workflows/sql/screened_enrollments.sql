-- Distinct enrollment commands with their defaults, each judged as if it were the only one.
SELECT c.cmd_id, c.business_employee_id, c.course_code,
    coalesce(c.enrollment_date, DATE '2025-01-01') AS enrollment_date,
    coalesce(c.department_id, h.department_id) AS department_id,
    CASE WHEN c.business_employee_id IS NULL OR c.course_code IS NULL THEN 'missing_value'
         WHEN c.business_employee_id NOT IN (
             SELECT business_entity_id FROM employees WHERE current_flag) THEN 'inactive_employee'
         WHEN c.course_code NOT IN (SELECT course_code FROM courses) THEN 'unknown_course'
         WHEN c.enrollment_date > DATE '2025-01-01' THEN 'future_date'
         WHEN a.is_enrolled THEN 'already_active'
         WHEN coalesce(c.department_id, h.department_id) IS NOT NULL AND d.name IS NULL
             THEN 'unknown_department'
         ELSE 'accepted' END AS own_rule
FROM (SELECT DISTINCT * FROM enrollment_commands) c
LEFT JOIN (${current_department}) h ON h.business_entity_id = c.business_employee_id
LEFT JOIN departments d ON d.department_id = coalesce(c.department_id, h.department_id)
LEFT JOIN (
    SELECT business_employee_id, course_code,
        bool_or(request_status IN ('Pending', 'Completed')) AS is_enrolled
    FROM requests GROUP BY ALL
) a USING (business_employee_id, course_code)
