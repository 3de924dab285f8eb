SELECT r.cmd_id AS review_cmd_id, q.business_employee_id, q.course_code,
    e.cmd_id AS enrollment_cmd_id,
    date_sub('second', r.submitted_at, e.submitted_at) AS delay_seconds
FROM review_commands r
JOIN expiry_queue q USING (queue_id)
LEFT JOIN enrollment_commands e
    ON e.business_employee_id = q.business_employee_id AND e.course_code = q.course_code
    AND e.submitted_at BETWEEN r.submitted_at AND r.submitted_at + INTERVAL 14 DAY
WHERE r.review_decision = 'Re-Enroll' AND r.submitted_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY r.cmd_id ORDER BY e.submitted_at, e.cmd_id) = 1
