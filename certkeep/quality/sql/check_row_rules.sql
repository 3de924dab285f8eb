WITH tests(table_name, row_key, rule) AS (
    SELECT 'courses', course_code, unnest([
        if(validity_months <= 0, 'validity_range', NULL),
        if(replace(course_code, ' ', '') = '', 'blank_code', NULL),
        if(replace(course_name, ' ', '') = '', 'blank_name', NULL)])
    FROM courses
    UNION SELECT 'requests', training_request_id::VARCHAR, unnest([
        if(score < 0 OR score > 100, 'score_range', NULL),
        if(request_status NOT IN ('Pending', 'Completed', 'Failed', 'Expired'), 'bad_status', NULL),
        if(exam_date < enrollment_date, 'exam_before_enrollment', NULL),
        if(certification_expiry_date < exam_date, 'expiry_before_exam', NULL)])
    FROM requests
    UNION SELECT 'expiry_queue', queue_id::VARCHAR,
        if(queue_status NOT IN ('Pending Review', 'Notified', 'Resolved'), 'bad_status', NULL)
    FROM expiry_queue
    UNION SELECT 'review_commands', cmd_id::VARCHAR, unnest([
        if(review_decision NOT IN ('Re-Enroll', 'Waived', 'Terminated'), 'bad_decision', NULL),
        if(replace(reviewed_by, ' ', '') = '', 'blank_reviewer', NULL)])
    FROM review_commands
)
SELECT * FROM tests WHERE rule IS NOT NULL
