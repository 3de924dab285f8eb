SELECT (SELECT coalesce(max(training_request_id), 0) FROM requests)
        + row_number() OVER (ORDER BY business_employee_id, course_code) AS training_request_id,
    business_employee_id, course_code, DATE '2025-01-01' AS enrollment_date,
    NULL::DATE AS exam_date, NULL::DECIMAL(5, 2) AS score, NULL::DATE AS certification_expiry_date,
    'Pending' AS request_status, min(department_id) AS department_id,
    TIMESTAMP '2025-01-01' AS created_date
FROM (${missing_enrollments})
SEMI JOIN departments USING (department_id)
SEMI JOIN courses USING (course_code)
GROUP BY business_employee_id, course_code
