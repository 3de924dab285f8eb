WITH stored(object_name, row_count, column_count) AS (
    SELECT 'courses', count(*), 5 FROM courses
    UNION ALL SELECT 'departments', count(*), 2 FROM departments
    UNION ALL SELECT 'requirements', count(*), 5 FROM requirements
    UNION ALL SELECT 'employees', count(*), 7 FROM employees
    UNION ALL SELECT 'department_history', count(*), 4 FROM department_history
    UNION ALL SELECT 'requests', count(*), 10 FROM requests
    UNION ALL SELECT 'expiry_queue', count(*), 8 FROM expiry_queue
)
SELECT object_name, 'table' AS object_type, row_count, column_count FROM stored
UNION ALL
SELECT unnest(['training_summary', 'pending_certifications', 'department_compliance',
    'employee_self_service']), 'view', NULL, NULL
