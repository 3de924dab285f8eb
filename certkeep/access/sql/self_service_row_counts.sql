WITH records AS (${detailed_requests}), logins AS (${staff_logins})
SELECT login, 'all' AS scope, (SELECT count(*) FROM records) AS visible_rows,
    (SELECT count(DISTINCT business_employee_id) FROM records) AS visible_employees
FROM logins WHERE is_admin
UNION ALL
SELECT login, if(employee_id IS NULL, 'none', 'own'), count(training_request_id),
    count(DISTINCT business_employee_id)
FROM logins LEFT JOIN records ON business_employee_id = employee_id
WHERE NOT is_admin
GROUP BY ALL
