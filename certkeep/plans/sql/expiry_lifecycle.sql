-- The inner names hide the input tables, so the reviews see them as the earlier stages left them.
WITH swept AS (
    SELECT * REPLACE (
        if(request_status = 'Completed' AND certification_expiry_date < DATE '2025-01-01',
           'Expired', request_status) AS request_status)
    FROM requests
),
warned AS (
    SELECT * REPLACE (if(queue_status = 'Pending Review', 'Notified', queue_status) AS queue_status)
    FROM (${enqueue_expired})
),
decided AS (
    WITH requests AS (SELECT * FROM swept), expiry_queue AS (SELECT * FROM warned)
    SELECT * FROM (${apply_reviews})
)
SELECT queue_id, q.training_request_id,
    if(d.cmd_id IS NULL, q.queue_status, 'Resolved') AS queue_status,
    coalesce(f.new_status, r.request_status) AS request_status, d.cmd_id
FROM warned q
LEFT JOIN swept r USING (training_request_id)
LEFT JOIN (
    SELECT training_request_id, max_by(new_status, cmd_id) AS new_status FROM decided GROUP BY ALL
) f USING (training_request_id)
LEFT JOIN decided d USING (queue_id)
