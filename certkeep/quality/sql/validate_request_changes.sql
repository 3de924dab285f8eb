WITH updated AS (
    SELECT training_request_id, r.business_employee_id, r.course_code, r.enrollment_date,
        x.cmd_id, x.exam_date, x.score,
        if(x.cmd_id IS NULL, r.request_status, x.request_status) IN ('Pending', 'Completed')
            AS is_active
    FROM requests r LEFT JOIN (${latest_exam_results}) x USING (training_request_id)
),
numbered AS (
    SELECT *,
        CASE WHEN enrollment_date > DATE '2025-01-01' THEN 50001
             WHEN exam_date < enrollment_date THEN 50002
             WHEN score NOT BETWEEN 0 AND 100 THEN 50003
             WHEN is_active AND count(*) FILTER (is_active)
                 OVER (PARTITION BY business_employee_id, course_code) > 1 THEN 50004
        END AS error_number
    FROM updated
)
SELECT training_request_id,
    CASE error_number WHEN 50001 THEN 'future_enrollment' WHEN 50002 THEN 'exam_before_enrollment'
                      WHEN 50003 THEN 'score_range' ELSE 'duplicate_active' END AS rule,
    error_number
FROM numbered
WHERE cmd_id IS NOT NULL AND error_number IS NOT NULL
