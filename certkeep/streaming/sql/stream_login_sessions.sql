WITH marked AS (
    SELECT *, attempted_at > lag(attempted_at) OVER (PARTITION BY login ORDER BY attempted_at)
        + INTERVAL 30 MINUTE AS after_pause
    FROM (SELECT DISTINCT * FROM access_attempts)
    WHERE login IS NOT NULL AND attempted_at IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY login ORDER BY attempted_at) AS n
    FROM marked
)
SELECT login, min(attempted_at) AS session_start, max(attempted_at) AS session_end,
    count(*) AS attempt_count,
    count(*) FILTER (action IN ('INSERT', 'UPDATE', 'DELETE')) AS write_count
FROM numbered
GROUP BY login, n
