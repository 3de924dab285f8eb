-- Each login that occurs anywhere, with itself and each of its roles as a grantee.
SELECT * FROM (
    SELECT login, unnest(roles) AS grantee FROM employees
    UNION SELECT login, login FROM employees
    UNION SELECT login, login FROM access_attempts
    UNION SELECT submitted_by, submitted_by FROM enrollment_commands
    UNION SELECT submitted_by, submitted_by FROM exam_results
    UNION SELECT submitted_by, submitted_by FROM review_commands
)
WHERE login IS NOT NULL
