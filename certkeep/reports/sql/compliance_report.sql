SELECT if(department_name IS NULL, NULL, department_id) AS department_id, department_name,
    course_code, course_name, business_employee_id, first_name, last_name, enrollment_date,
    exam_date, score, certification_expiry_date, request_status, compliance_flag
FROM (${detailed_requests})
WHERE enrollment_date BETWEEN DATE '2020-01-01' AND DATE '2024-12-31'
ORDER BY department_name NULLS FIRST, course_code, last_name NULLS FIRST, first_name NULLS FIRST
