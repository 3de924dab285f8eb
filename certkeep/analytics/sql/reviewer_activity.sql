SELECT translate(trim(reviewed_by, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        AS reviewer,
    count(*) FILTER (review_decision = 'Re-Enroll') AS reenroll_count,
    count(*) FILTER (review_decision = 'Waived') AS waived_count,
    count(*) FILTER (review_decision = 'Terminated') AS terminated_count,
    count(DISTINCT queue_id) AS item_count, avg((review_decision = 'Waived')::INT) AS waiver_share,
    avg(submitted_at::DATE - queued_date::DATE) AS mean_wait
FROM (SELECT DISTINCT * FROM review_commands) JOIN expiry_queue USING (queue_id)
WHERE review_decision IN ('Re-Enroll', 'Waived', 'Terminated') AND trim(reviewed_by, ' ') <> ''
GROUP BY ALL
