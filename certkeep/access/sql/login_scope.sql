WITH tails AS (
    SELECT login,
        regexp_extract(login, '(?s)_Mgr_(.{0,10})', 1) AS manager_tail,
        regexp_extract(login, '(?s)_Emp_(.{0,10})', 1) AS employee_tail
    FROM (SELECT login FROM employees UNION SELECT login FROM access_attempts)
    WHERE login IS NOT NULL
)
SELECT login,
    if(manager_tail SIMILAR TO ' *[+-]?[0-9]+ *', TRY_CAST(manager_tail AS SMALLINT), NULL)::BIGINT
        AS department_id,
    if(employee_tail SIMILAR TO ' *[+-]?[0-9]+ *', TRY_CAST(employee_tail AS BIGINT), NULL)
        AS employee_id
FROM tails
