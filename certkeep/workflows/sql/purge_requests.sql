SELECT training_request_id,
    CASE WHEN request_status IN ('Failed', 'Expired') AND exam_date < DATE '2022-01-01'
         THEN if(count(queue_id) > 0, 'blocked', 'deleted') ELSE 'kept' END AS outcome,
    count(queue_id) AS child_count
FROM requests LEFT JOIN expiry_queue USING (training_request_id)
GROUP BY training_request_id, request_status, exam_date
