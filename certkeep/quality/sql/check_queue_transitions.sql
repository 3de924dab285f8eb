SELECT queue_id, queue_status AS old_status, new_status, cmd_id, 50010 AS error_number
FROM expiry_queue JOIN (
    SELECT queue_id, max_by(queue_status, cmd_id) AS new_status, max(cmd_id) AS cmd_id
    FROM review_commands WHERE queue_status IS NOT NULL GROUP BY queue_id
) USING (queue_id)
WHERE old_status <> new_status
    AND [old_status, new_status] NOT IN (['Pending Review', 'Notified'], ['Notified', 'Resolved'])
