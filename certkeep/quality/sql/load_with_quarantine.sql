WITH request_faults AS (
    SELECT *,
        CASE WHEN request_status NOT IN ('Pending', 'Completed', 'Failed', 'Expired')
                 THEN 'bad_status'
             WHEN score NOT BETWEEN 0 AND 100 THEN 'score_range'
             WHEN exam_date < enrollment_date THEN 'exam_before_enrollment'
             WHEN certification_expiry_date < exam_date THEN 'expiry_before_exam'
             WHEN course_code NOT IN (SELECT course_code FROM courses) THEN 'unknown_course'
             WHEN business_employee_id NOT IN (SELECT business_entity_id FROM employees)
                 THEN 'unknown_employee'
             WHEN department_id IS NOT NULL
                 AND department_id NOT IN (SELECT department_id FROM departments)
                 THEN 'unknown_department' END AS fault
    FROM requests
),
judged_requests AS (
    SELECT training_request_id, coalesce(fault, if(is_active AND row_number() OVER (
        PARTITION BY business_employee_id, course_code, fault, is_active
        ORDER BY training_request_id) > 1, 'duplicate_active', NULL)) AS rule
    FROM (SELECT *, request_status IN ('Pending', 'Completed') AS is_active FROM request_faults)
),
item_faults AS (
    SELECT *,
        CASE WHEN queue_status NOT IN ('Pending Review', 'Notified', 'Resolved') THEN 'bad_status'
             WHEN course_code NOT IN (SELECT course_code FROM courses) THEN 'unknown_course'
             WHEN business_employee_id NOT IN (SELECT business_entity_id FROM employees)
                 THEN 'unknown_employee'
             WHEN training_request_id NOT IN (
                 SELECT training_request_id FROM judged_requests WHERE rule IS NULL)
                 THEN 'request_not_loaded' END AS fault
    FROM expiry_queue
)
SELECT 'requests' AS table_name, training_request_id AS row_id, rule FROM judged_requests
UNION ALL
SELECT 'expiry_queue', queue_id, coalesce(fault, if(row_number() OVER (
    PARTITION BY training_request_id, fault ORDER BY queue_id) > 1, 'duplicate_request', NULL))
FROM item_faults
