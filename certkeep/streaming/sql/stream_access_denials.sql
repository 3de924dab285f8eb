SELECT login, date_trunc('hour', attempted_at) AS hour_start, count(*) AS attempt_count,
    count(*) FILTER (NOT allowed) AS refused_count
FROM (${audit_access})
JOIN (SELECT DISTINCT attempt_id, attempted_at FROM access_attempts) USING (attempt_id)
WHERE login IS NOT NULL AND attempted_at IS NOT NULL
GROUP BY ALL
HAVING refused_count >= 5
