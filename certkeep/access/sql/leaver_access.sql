WITH people AS (
    SELECT login, if(current_flag = false, max(end_date), NULL) AS last_day
    FROM employees LEFT JOIN department_history USING (business_entity_id)
    GROUP BY business_entity_id, login, current_flag
),
retired AS (
    SELECT login, max(last_day) AS left_on FROM people
    GROUP BY login HAVING count(last_day) = count(*)
)
SELECT login, left_on, count(DISTINCT attempt_id) AS attempt_count,
    min(attempted_at) AS first_attempt_at, max(attempted_at) AS last_attempt_at
FROM retired JOIN access_attempts USING (login)
WHERE attempted_at::DATE > left_on
GROUP BY ALL
