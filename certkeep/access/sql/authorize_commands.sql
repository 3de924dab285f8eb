WITH sent(feed, cmd_id, login, needed_object, needed_action) AS (
    SELECT 'enrollment_commands', cmd_id, submitted_by, 'enroll_employees', 'EXECUTE'
    FROM enrollment_commands
    UNION SELECT 'exam_results', cmd_id, submitted_by, 'requests', 'UPDATE' FROM exam_results
    UNION SELECT 'review_commands', cmd_id, submitted_by, 'apply_reviews', 'EXECUTE'
    FROM review_commands
)
SELECT feed, cmd_id, login AS submitted_by,
    count(*) FILTER (effect = 'GRANT') > 0 AND count(*) FILTER (effect = 'DENY') = 0 AS allowed
FROM sent
LEFT JOIN (${login_grantees}) l USING (login)
LEFT JOIN role_grants g ON g.grantee = l.grantee AND g.object_schema = 'training'
    AND g.action = needed_action AND coalesce(g.object_name, needed_object) = needed_object
GROUP BY ALL
