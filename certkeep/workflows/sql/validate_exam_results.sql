-- Walks through each employee and course's results, keeping the list of active requests.
WITH RECURSIVE screened AS MATERIALIZED (${screened_exam_results}),
turns AS MATERIALIZED (
    SELECT *, request_status IN ('Pending', 'Completed') AS activates,
        row_number() OVER (PARTITION BY business_employee_id, course_code ORDER BY cmd_id) AS turn
    FROM screened WHERE own_rule = 'accepted'
),
walk AS (
    SELECT business_employee_id, course_code, 1::BIGINT AS turn, NULL::BIGINT AS refused_id,
        coalesce(list(training_request_id)
            FILTER (request_status IN ('Pending', 'Completed')), []) AS active
    FROM requests GROUP BY business_employee_id, course_code
    UNION ALL
    SELECT business_employee_id, course_code, turn + 1, if(refused, cmd_id, NULL),
        CASE WHEN refused THEN active WHEN activates THEN [training_request_id] ELSE others END
    FROM (
        SELECT *, list_filter(active, lambda id: id <> training_request_id) AS others,
            activates AND len(others) > 0 AS refused
        FROM walk JOIN turns USING (business_employee_id, course_code, turn)
    )
)
SELECT cmd_id, if(refused_id IS NULL, own_rule, 'duplicate_active') AS rule,
    CASE rule WHEN 'future_enrollment' THEN 50001 WHEN 'exam_before_enrollment' THEN 50002
              WHEN 'score_range' THEN 50003 WHEN 'duplicate_active' THEN 50004 END AS error_number
FROM screened LEFT JOIN walk ON refused_id = cmd_id
