WITH RECURSIVE turns AS MATERIALIZED (
    SELECT queue_id, queue_status AS asked,
        row_number() OVER (PARTITION BY queue_id ORDER BY cmd_id) - 1 AS done
    FROM (SELECT DISTINCT * FROM review_commands) WHERE queue_status IS NOT NULL
),
walk AS (
    SELECT queue_id, queue_status AS old_status, queue_status, 0::BIGINT AS accepted_count,
        0::BIGINT AS done
    FROM expiry_queue
    UNION ALL
    SELECT queue_id, old_status, if(legal, asked, queue_status), accepted_count + legal::INT,
        done + 1
    FROM (
        SELECT *, asked = queue_status
            OR (queue_status = 'Pending Review' AND asked = 'Notified')
            OR (queue_status = 'Notified' AND asked = 'Resolved') AS legal
        FROM walk JOIN turns USING (queue_id, done)
    )
)
SELECT queue_id, old_status, queue_status, accepted_count, done - accepted_count AS refused_count
FROM walk
QUALIFY done = max(done) OVER (PARTITION BY queue_id)
