SELECT * FROM exam_results
QUALIFY row_number() OVER (PARTITION BY training_request_id ORDER BY cmd_id DESC) = 1
