WITH cells(table_name, row_key, cell) AS (
    SELECT 'courses', course_code,
        unnest(map_entries(MAP {'course_code': course_code, 'course_name': course_name}))
    FROM courses
    UNION ALL SELECT 'departments', department_id::VARCHAR, {key: 'name', value: name}
    FROM departments
    UNION ALL SELECT 'requirements', requirement_id::VARCHAR,
        {key: 'course_code', value: course_code}
    FROM requirements
    UNION ALL SELECT 'employees', business_entity_id::VARCHAR,
        unnest(map_entries(MAP {'first_name': first_name, 'last_name': last_name,
            'job_title': job_title, 'current_flag': current_flag::VARCHAR}))
    FROM employees
    UNION ALL SELECT 'requests', training_request_id::VARCHAR,
        unnest(map_entries(MAP {'course_code': course_code, 'request_status': request_status}))
    FROM requests
    UNION ALL SELECT 'expiry_queue', queue_id::VARCHAR,
        unnest(map_entries(MAP {'course_code': course_code, 'queue_status': queue_status}))
    FROM expiry_queue
    UNION ALL SELECT 'enrollment_commands', cmd_id::VARCHAR,
        unnest(map_entries(MAP {'business_employee_id': business_employee_id::VARCHAR,
            'course_code': course_code, 'department_id': department_id::VARCHAR}))
    FROM enrollment_commands
    UNION ALL SELECT 'exam_results', cmd_id::VARCHAR,
        unnest(map_entries(MAP {'training_request_id': training_request_id::VARCHAR,
            'request_status': request_status}))
    FROM exam_results
    UNION ALL SELECT 'review_commands', cmd_id::VARCHAR,
        unnest(map_entries(MAP {'queue_id': queue_id::VARCHAR, 'review_decision': review_decision,
            'review_notes': review_notes, 'reviewed_by': reviewed_by,
            'queue_status': queue_status}))
    FROM review_commands
),
limits(column_name, max_length) AS (VALUES
    ('course_code', 10), ('request_status', 20), ('queue_status', 20), ('review_decision', 30),
    ('job_title', 50), ('name', 50), ('course_name', 100), ('reviewed_by', 100),
    ('review_notes', 500)
)
SELECT DISTINCT table_name, row_key, cell.key AS column_name,
    CASE WHEN length(cell.value) > max_length THEN 'too_long'
         WHEN cell.value IS NULL
             AND cell.key NOT IN ('department_id', 'review_notes', 'queue_status') THEN 'not_null'
         WHEN cell.key = 'department_id'
             AND TRY_CAST(cell.value AS BIGINT) NOT BETWEEN -32768 AND 32767 THEN 'out_of_range'
    END AS rule
FROM cells LEFT JOIN limits ON limits.column_name = cell.key
WHERE rule IS NOT NULL
