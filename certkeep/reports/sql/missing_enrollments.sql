-- Required training for which the employee has no active request.
SELECT * FROM (${required_training})
ANTI JOIN (SELECT * FROM requests WHERE request_status IN ('Pending', 'Completed'))
    USING (business_employee_id, course_code)
