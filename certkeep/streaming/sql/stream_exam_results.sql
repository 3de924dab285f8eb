SELECT training_request_id, cmd_id, exam_date, score, certification_expiry_date, request_status,
    request_status <> stored_status AS status_changed
FROM (${screened_exam_results})
WHERE own_rule = 'accepted'
QUALIFY cmd_id = max(cmd_id) OVER (PARTITION BY training_request_id)
