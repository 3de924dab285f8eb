SELECT business_employee_id, course_code, exam_date, certification_expiry_date AS expiry
FROM requests
WHERE request_status IN ('Completed', 'Expired') AND certification_expiry_date >= exam_date
