SELECT * FROM requirements
UNION ALL
SELECT (SELECT coalesce(max(requirement_id), 0) FROM requirements)
        + row_number() OVER (ORDER BY department_id, course_code),
    department_id, course_code, true, TIMESTAMP '2025-01-01'
FROM (
    SELECT department_id,
        unnest((SELECT list(course_code) FROM courses WHERE is_mandatory)) AS course_code
    FROM departments
    EXCEPT
    SELECT department_id, course_code FROM requirements
)
