-- Labelled requests of known people for known courses, with the names of all three parties.
SELECT r.*, e.first_name, e.last_name, e.job_title,
    c.course_name, c.is_mandatory, c.validity_months, d.name AS department_name
FROM (${labelled_requests}) r
JOIN employees e ON e.business_entity_id = r.business_employee_id
JOIN courses c USING (course_code)
LEFT JOIN departments d USING (department_id)
