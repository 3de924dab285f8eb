SELECT q.requirement_id, q.department_id, q.course_code, business_entity_id AS business_employee_id
FROM requirements q
JOIN department_history h USING (department_id)
JOIN employees e USING (business_entity_id)
WHERE q.is_required AND h.end_date IS NULL AND e.current_flag
