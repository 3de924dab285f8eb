WITH statuses AS (
    SELECT department_id, compliance_status, count(*) AS n
    FROM (${department_compliance}) GROUP BY ALL
)
SELECT login, coalesce(sum(n), 0)::BIGINT AS visible_rows,
    coalesce(sum(n) FILTER (compliance_status = 'Missing Enrollment'), 0)::BIGINT AS missing_rows,
    coalesce(sum(n) FILTER (compliance_status = 'Compliant'), 0)::BIGINT AS compliant_rows
FROM (${staff_logins}) l
LEFT JOIN statuses s ON l.is_admin OR s.department_id = l.department_id
WHERE l.is_admin OR l.is_manager
GROUP BY login
