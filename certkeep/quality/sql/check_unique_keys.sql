WITH keys(table_name, key_name, key_value) AS (
    SELECT 'courses', 'primary', course_code FROM courses
    UNION ALL SELECT 'requirements', 'primary', requirement_id::VARCHAR FROM requirements
    UNION ALL SELECT 'requirements', 'department_course', department_id || '|' || course_code
        FROM requirements
    UNION ALL SELECT 'requests', 'primary', training_request_id::VARCHAR FROM requests
    UNION ALL SELECT 'expiry_queue', 'primary', queue_id::VARCHAR FROM expiry_queue
    UNION ALL SELECT 'expiry_queue', 'request', training_request_id::VARCHAR FROM expiry_queue
    UNION ALL SELECT 'employees', 'primary', business_entity_id::VARCHAR FROM employees
    UNION ALL SELECT 'employees', 'login', login FROM employees WHERE login IS NOT NULL
    UNION ALL SELECT 'enrollment_commands', 'primary', cmd_id::VARCHAR FROM enrollment_commands
    UNION ALL SELECT 'exam_results', 'primary', cmd_id::VARCHAR FROM exam_results
    UNION ALL SELECT 'review_commands', 'primary', cmd_id::VARCHAR FROM review_commands
)
SELECT *, count(*) AS row_count FROM keys GROUP BY ALL HAVING count(*) > 1
