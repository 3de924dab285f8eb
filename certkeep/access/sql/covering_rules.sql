-- Each attempt with each rule that covers it.
SELECT DISTINCT a.attempt_id, a.attempted_at, a.login, g.*
FROM access_attempts a
JOIN (${login_grantees}) USING (login)
JOIN role_grants g USING (grantee, object_schema, action)
WHERE coalesce(g.object_name, a.object_name) = a.object_name
