SELECT *, verdict = 'allowed' AS allowed FROM (
    SELECT attempt_id, a.login,
        CASE WHEN bool_or(effect = 'DENY') THEN 'denied'
             WHEN bool_or(effect = 'GRANT') THEN 'allowed' ELSE 'no_grant' END AS verdict
    FROM access_attempts a LEFT JOIN (${covering_rules}) USING (attempt_id)
    GROUP BY ALL
)
