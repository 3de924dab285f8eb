WITH queued AS (${enqueue_expired}),
warnings AS (WITH expiry_queue AS (SELECT * FROM queued) SELECT * FROM (${notify_expiry_queue}))
SELECT notification_id, queue_id, training_request_id, q.business_employee_id, message_text
FROM warnings JOIN queued q USING (queue_id)
