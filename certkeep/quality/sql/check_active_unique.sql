SELECT training_request_id, business_employee_id, course_code, count(*) OVER pair AS active_count,
    min(training_request_id) OVER pair AS first_request_id
FROM requests
WHERE request_status IN ('Pending', 'Completed')
WINDOW pair AS (PARTITION BY business_employee_id, course_code)
QUALIFY active_count > 1
