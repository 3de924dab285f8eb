SELECT row_number() OVER (ORDER BY cmd_id) AS error_log_id, cmd_id, error_number,
    CASE error_number
        WHEN 51001 THEN 'BusinessEmployeeID and CourseCode are required.'
        WHEN 51002 THEN 'Employee not found or is not active.'
        WHEN 51003 THEN 'CourseCode does not exist.'
        WHEN 51004 THEN 'EnrollmentDate cannot be in the future.'
        WHEN 51005 THEN 'Employee already has an active enrollment for this course.'
        ELSE 'Unknown department.' END AS error_message,
    'enroll_employees' AS error_procedure, NULL::INT AS error_line, 'Error' AS log_category,
    TIMESTAMP '2025-01-01' AS logged_date
FROM (${validate_enrollments})
WHERE rule <> 'accepted'
