SELECT login, department_id, employee_id,
    count(*) FILTER (list_contains(roles, 'admin')) > 0 AS is_admin,
    count(*) FILTER (list_contains(roles, 'manager')) > 0 AS is_manager
FROM employees JOIN (${login_scope}) USING (login)
GROUP BY ALL
