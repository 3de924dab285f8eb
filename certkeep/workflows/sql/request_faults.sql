-- The rows of "written" with the rules that they break; "stored" holds the requests before.
SELECT *, list_filter([
    if(lacks_value, 'not_null', NULL),
    if(is_too_long, 'too_long', NULL),
    if(lacks_parent, 'unknown_parent', NULL),
    if(request_status NOT IN ('Pending', 'Completed', 'Failed', 'Expired'), 'bad_status', NULL),
    if(score NOT BETWEEN 0 AND 100, 'score_range', NULL),
    if(exam_date < enrollment_date, 'exam_before_enrollment', NULL),
    if(certification_expiry_date < exam_date, 'expiry_before_exam', NULL),
    if(enrollment_date > DATE '2025-01-01', 'future_enrollment', NULL),
    if(request_status IN ('Pending', 'Completed') AND active > 1, 'duplicate_active', NULL)
], lambda rule: rule IS NOT NULL) AS broken
FROM written LEFT JOIN (
    SELECT business_employee_id, course_code, count(*) AS active
    FROM (FROM written UNION ALL BY NAME FROM stored ANTI JOIN written USING (training_request_id))
    WHERE request_status IN ('Pending', 'Completed') GROUP BY ALL
) USING (business_employee_id, course_code)
