SELECT unnest((SELECT list(course_code) FROM courses WHERE is_mandatory)) AS course_code,
    business_entity_id AS business_employee_id
FROM employees WHERE current_flag
EXCEPT
SELECT course_code, business_employee_id
FROM requests WHERE request_status IN ('Pending', 'Completed')
