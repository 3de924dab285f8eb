-- Walks through each employee and course's commands, keeping active requests and resolved items.
WITH RECURSIVE commands AS MATERIALIZED (
    SELECT c.cmd_id, queue_id, c.review_decision = 'Waived' AS waives, q.queue_status,
        training_request_id, r.business_employee_id, r.course_code,
        CASE WHEN queue_id IS NULL OR c.review_decision IS NULL OR c.reviewed_by IS NULL
                 THEN 'missing_value'
             WHEN c.review_decision NOT IN ('Re-Enroll', 'Waived', 'Terminated') THEN 'bad_decision'
             WHEN replace(c.reviewed_by, ' ', '') = '' THEN 'blank_reviewer'
             WHEN q.queue_status IS NULL THEN 'unknown_item'
             WHEN q.queue_status = 'Resolved' THEN 'already_resolved'
             WHEN length(c.reviewed_by) > 100 OR length(c.review_notes) > 500 THEN 'too_long'
             WHEN r.request_status IS NULL THEN 'unknown_request' END AS own_rule
    FROM (SELECT DISTINCT * FROM review_commands) c
    LEFT JOIN expiry_queue q USING (queue_id)
    LEFT JOIN requests r USING (training_request_id)
),
turns AS MATERIALIZED (
    SELECT *,
        row_number() OVER (PARTITION BY business_employee_id, course_code ORDER BY cmd_id) AS turn
    FROM commands WHERE own_rule IS NULL OR own_rule = 'too_long'
),
walk AS (
    SELECT business_employee_id, course_code, 1::BIGINT AS turn, NULL::BIGINT AS judged_id,
        NULL::VARCHAR AS verdict, []::BIGINT[] AS resolved,
        coalesce(list(training_request_id)
            FILTER (request_status IN ('Pending', 'Completed')), []) AS active
    FROM requests GROUP BY business_employee_id, course_code
    UNION ALL
    SELECT business_employee_id, course_code, turn + 1, cmd_id, outcome,
        if(outcome = 'accepted', list_append(resolved, queue_id), resolved),
        CASE WHEN outcome <> 'accepted' THEN active
             WHEN waives THEN [training_request_id] ELSE others END
    FROM (
        SELECT *, list_filter(active, lambda id: id <> training_request_id) AS others,
            CASE WHEN list_contains(resolved, queue_id) THEN 'already_resolved'
                 WHEN own_rule IS NOT NULL THEN own_rule
                 WHEN waives AND len(others) > 0 THEN 'duplicate_active'
                 WHEN queue_status NOT IN ('Pending Review', 'Notified') THEN 'bad_transition'
                 ELSE 'accepted' END AS outcome
        FROM walk JOIN turns USING (business_employee_id, course_code, turn)
    )
)
SELECT cmd_id, coalesce(verdict, own_rule) AS rule,
    CASE rule WHEN 'missing_value' THEN 51201 WHEN 'bad_decision' THEN 51202
              WHEN 'blank_reviewer' THEN 51203 WHEN 'unknown_item' THEN 51204
              WHEN 'already_resolved' THEN 51205 WHEN 'bad_transition' THEN 50010
    END AS error_number
FROM commands LEFT JOIN walk ON judged_id = cmd_id
