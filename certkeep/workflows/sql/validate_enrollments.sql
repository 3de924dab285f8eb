WITH judged AS (
    SELECT cmd_id,
        if(own_rule IN ('accepted', 'unknown_department')
           AND count(*) FILTER (own_rule = 'accepted') OVER earlier > 0,
           'already_active', own_rule) AS rule
    FROM (${screened_enrollments})
    WINDOW earlier AS (PARTITION BY business_employee_id, course_code ORDER BY cmd_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT *,
    CASE rule WHEN 'missing_value' THEN 51001 WHEN 'inactive_employee' THEN 51002
              WHEN 'unknown_course' THEN 51003 WHEN 'future_date' THEN 51004
              WHEN 'already_active' THEN 51005 END AS error_number
FROM judged
