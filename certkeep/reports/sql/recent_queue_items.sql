SELECT queue_id, training_request_id, course_code, queue_status, days_overdue
FROM expiry_queue
WHERE queue_status IN ('Pending Review', 'Notified')
ORDER BY queue_id DESC
LIMIT 10
