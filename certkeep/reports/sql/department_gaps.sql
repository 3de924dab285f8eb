SELECT department_id, name AS department_name, count(*) AS missing_count,
    min(business_employee_id) AS sample_employee_id
FROM (${missing_enrollments}) JOIN departments USING (department_id)
GROUP BY ALL
