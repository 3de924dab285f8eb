SELECT r.training_request_id, r.department_id AS old_department_id,
    coalesce(h.department_id, r.department_id) AS department_id,
    h.department_id IS NOT NULL AS is_updated
FROM (SELECT * FROM requests ANTI JOIN departments USING (department_id)) r
LEFT JOIN (SELECT * FROM department_history SEMI JOIN departments USING (department_id)) h
    ON h.business_entity_id = r.business_employee_id AND h.start_date <= r.enrollment_date
    AND coalesce(h.end_date, DATE '9999-12-31') >= r.enrollment_date
QUALIFY row_number() OVER (
    PARTITION BY r.training_request_id ORDER BY h.start_date DESC, h.department_id) = 1
