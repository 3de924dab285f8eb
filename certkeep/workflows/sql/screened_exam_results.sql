-- Distinct results, each judged against its own request alone.
SELECT x.*, r.business_employee_id, r.course_code, r.request_status AS stored_status,
    CASE WHEN x.training_request_id IS NULL OR x.request_status IS NULL THEN 'missing_value'
         WHEN r.request_status IS NULL THEN 'unknown_request'
         WHEN r.enrollment_date > DATE '2025-01-01' THEN 'future_enrollment'
         WHEN x.exam_date < r.enrollment_date THEN 'exam_before_enrollment'
         WHEN x.score NOT BETWEEN 0 AND 100 THEN 'score_range'
         WHEN x.certification_expiry_date < x.exam_date THEN 'expiry_before_exam'
         WHEN x.request_status NOT IN ('Pending', 'Completed', 'Failed', 'Expired')
             THEN 'bad_status'
         ELSE 'accepted' END AS own_rule
FROM (SELECT DISTINCT * FROM exam_results) x
LEFT JOIN requests r USING (training_request_id)
