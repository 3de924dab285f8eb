WITH obligations AS (
    SELECT n.department_id, course_code, business_employee_id,
        count(*) FILTER (compliance_status = 'Compliant') > 0 AS is_met
    FROM (${required_training}) n
    LEFT JOIN (${labelled_requests}) USING (business_employee_id, course_code)
    GROUP BY ALL
)
SELECT CASE grouping(department_id, course_code)
        WHEN 0 THEN 'department_course' WHEN 1 THEN 'department' WHEN 2 THEN 'course' ELSE 'total'
    END AS grain,
    department_id, course_code, count(*) AS obligation_count, count(*) FILTER (is_met) AS met_count,
    count(DISTINCT business_employee_id) AS employee_count,
    count(DISTINCT business_employee_id) FILTER (NOT is_met) AS employees_behind,
    avg(is_met::INT) AS compliance_rate
FROM obligations
GROUP BY CUBE (department_id, course_code)
HAVING count(*) > 0
