WITH links(table_name, row_key, column_name, parent_table, missing_value) AS (
    SELECT 'requests', training_request_id::VARCHAR,
        unnest(['course_code', 'business_employee_id', 'department_id']),
        unnest(['courses', 'employees', 'departments']),
        unnest([course_code, business_employee_id::VARCHAR, department_id::VARCHAR])
    FROM requests
    UNION ALL SELECT 'requirements', requirement_id::VARCHAR,
        unnest(['department_id', 'course_code']), unnest(['departments', 'courses']),
        unnest([department_id::VARCHAR, course_code])
    FROM requirements
    UNION ALL SELECT 'expiry_queue', queue_id::VARCHAR,
        unnest(['training_request_id', 'business_employee_id', 'course_code']),
        unnest(['requests', 'employees', 'courses']),
        unnest([training_request_id::VARCHAR, business_employee_id::VARCHAR, course_code])
    FROM expiry_queue
    UNION ALL SELECT 'department_history', business_entity_id::VARCHAR,
        unnest(['business_entity_id', 'department_id']), unnest(['employees', 'departments']),
        unnest([business_entity_id::VARCHAR, department_id::VARCHAR])
    FROM department_history
),
parents(parent_table, missing_value) AS (
    SELECT 'courses', course_code FROM courses
    UNION ALL SELECT 'employees', business_entity_id::VARCHAR FROM employees
    UNION ALL SELECT 'departments', department_id::VARCHAR FROM departments
    UNION ALL SELECT 'requests', training_request_id::VARCHAR FROM requests
)
SELECT * FROM links ANTI JOIN parents USING (parent_table, missing_value)
WHERE missing_value IS NOT NULL
