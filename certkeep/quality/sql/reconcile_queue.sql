SELECT * FROM (
    SELECT queue_id, unnest([
        if(r.request_status IS NULL, 'unknown_request', NULL),
        if(r.business_employee_id <> q.business_employee_id, 'employee_differs', NULL),
        if(r.course_code <> q.course_code, 'course_differs', NULL),
        if(r.request_status IS NOT NULL
           AND r.certification_expiry_date IS DISTINCT FROM q.expiry_date, 'expiry_differs', NULL),
        if(q.days_overdue <> q.queued_date::DATE - q.expiry_date, 'overdue_differs', NULL)
    ]) AS problem, training_request_id
    FROM expiry_queue q LEFT JOIN requests r USING (training_request_id)
)
WHERE problem IS NOT NULL
