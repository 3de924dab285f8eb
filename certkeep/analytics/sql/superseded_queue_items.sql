SELECT queue_id, training_request_id, r.business_employee_id, r.course_code, expiry_date,
    queue_status
FROM expiry_queue JOIN requests r USING (training_request_id)
WHERE queue_status IN ('Pending Review', 'Notified')
    AND r.request_status NOT IN ('Pending', 'Completed')
    AND EXISTS (
        FROM requests newer
        WHERE newer.business_employee_id = r.business_employee_id
            AND newer.course_code = r.course_code
            AND (newer.enrollment_date, newer.training_request_id)
                > (r.enrollment_date, r.training_request_id)
            AND newer.request_status IN ('Pending', 'Completed'))
