SELECT queue_id, training_request_id, cmd_id, review_decision, reviewed_by FROM (${apply_reviews})
