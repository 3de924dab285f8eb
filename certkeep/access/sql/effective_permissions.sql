SELECT login, object_schema, o.object_name, action, bool_and(effect = 'GRANT') AS allowed
FROM (${login_grantees})
SEMI JOIN (${login_scope}) USING (login)
JOIN role_grants g USING (grantee)
JOIN (SELECT DISTINCT object_schema, object_name FROM role_grants WHERE object_name IS NOT NULL) o
    USING (object_schema)
WHERE effect IN ('GRANT', 'DENY') AND coalesce(g.object_name, o.object_name) = o.object_name
GROUP BY ALL
