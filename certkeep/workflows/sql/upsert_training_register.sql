SELECT business_employee_id, course_code, training_request_id, enrollment_date, request_status,
    certification_expiry_date, count(*) OVER pair AS attempt_count,
    CASE WHEN min(created_date) OVER pair >= TIMESTAMP '2024-10-01' THEN 'inserted'
         WHEN max(created_date) OVER pair < TIMESTAMP '2024-10-01' THEN 'unchanged'
         ELSE 'updated' END AS change_type
FROM requests
WINDOW pair AS (PARTITION BY business_employee_id, course_code)
QUALIFY row_number() OVER (pair ORDER BY enrollment_date DESC, training_request_id DESC) = 1
