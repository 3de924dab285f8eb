SELECT training_request_id, original_id,
    CASE WHEN is_exact_copy THEN if(count(queue_id) > 0, 'blocked', 'deleted') ELSE 'kept' END
        AS outcome,
    count(queue_id) AS child_count
FROM (${duplicate_requests}) LEFT JOIN expiry_queue USING (training_request_id)
GROUP BY training_request_id, original_id, is_exact_copy
