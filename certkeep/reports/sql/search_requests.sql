SELECT * FROM (${training_history})
WHERE request_status = 'Pending'
ORDER BY enrollment_date DESC, training_request_id DESC
