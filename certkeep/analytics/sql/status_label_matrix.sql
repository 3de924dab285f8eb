SELECT request_status, certification_health, action_needed, needs_action, compliance_status,
    compliance_flag, count(*) AS request_count
FROM (${labelled_requests})
GROUP BY ALL
