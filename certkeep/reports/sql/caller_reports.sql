WITH callers AS (
    SELECT * FROM (${staff_logins})
    QUALIFY login = min(login) OVER (PARTITION BY CASE WHEN is_admin THEN 1
        WHEN department_id IS NOT NULL THEN 2 WHEN employee_id IS NOT NULL THEN 3 END)
), views AS (
    SELECT *, 'department_compliance' AS view_name, compliance_status AS label
    FROM (${department_compliance})
    UNION ALL BY NAME
    SELECT *, 'employee_self_service' AS view_name, score_class AS label
    FROM (${training_history})
)
SELECT login, view_name, v.department_id, business_employee_id, first_name, last_name, course_code,
    course_name, training_request_id, request_status, exam_date, score, certification_expiry_date,
    label
FROM callers c, views v
WHERE is_admin OR if(view_name = 'department_compliance',
    v.department_id = c.department_id, business_employee_id = c.employee_id)
