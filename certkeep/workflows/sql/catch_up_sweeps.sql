WITH caught AS (
    SELECT training_request_id, certification_expiry_date AS expiry_date, min(cutoff) AS cutoff
    FROM (${unqueued_requests})
    JOIN generate_series(TIMESTAMP '2024-10-08', TIMESTAMP '2024-12-31', INTERVAL 7 DAY) s(cutoff)
        ON created_date < cutoff AND certification_expiry_date < cutoff
    GROUP BY ALL
)
SELECT (SELECT coalesce(max(queue_id), 0) FROM expiry_queue)
        + row_number() OVER (ORDER BY cutoff, training_request_id) AS queue_id,
    training_request_id, expiry_date, (cutoff::DATE - expiry_date)::INT AS days_overdue,
    cutoff AS queued_date
FROM caught
