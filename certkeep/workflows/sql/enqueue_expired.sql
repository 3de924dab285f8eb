SELECT * FROM expiry_queue
UNION ALL
SELECT (SELECT coalesce(max(queue_id), 0) FROM expiry_queue)
        + row_number() OVER (ORDER BY training_request_id),
    training_request_id, business_employee_id, course_code, certification_expiry_date,
    (DATE '2025-01-01' - certification_expiry_date)::INT, 'Pending Review', TIMESTAMP '2025-01-01'
FROM (${unqueued_requests})
WHERE certification_expiry_date < DATE '2025-01-01'
