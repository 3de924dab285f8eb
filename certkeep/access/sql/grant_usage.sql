SELECT g.*, count(attempt_id) AS attempt_count, count(DISTINCT login) AS login_count,
    max(attempted_at) AS last_attempt_at
FROM (SELECT DISTINCT * FROM role_grants) g
LEFT JOIN (${covering_rules}) c ON c.grantee = g.grantee AND c.object_schema = g.object_schema
    AND c.object_name IS NOT DISTINCT FROM g.object_name AND c.action = g.action
    AND c.effect = g.effect
GROUP BY ALL
