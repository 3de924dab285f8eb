WITH stays AS (
    SELECT DISTINCT *, coalesce(end_date, DATE '10000-01-01') AS last_day
    FROM department_history WHERE (end_date >= start_date) IS NOT FALSE
),
open_stays AS (SELECT * FROM stays WHERE end_date IS NULL),
problems(business_entity_id, problem) AS (
    SELECT business_entity_id, 'reversed' FROM department_history WHERE end_date < start_date
    UNION SELECT business_entity_id, 'overlap' FROM stays a JOIN stays b USING (business_entity_id)
        WHERE a.start_date <= b.last_day AND b.start_date <= a.last_day
        AND (a.department_id, a.start_date, a.last_day)
            <> (b.department_id, b.start_date, b.last_day)
    UNION SELECT business_entity_id, 'gap' FROM stays a JOIN stays b USING (business_entity_id)
        GROUP BY business_entity_id, a.last_day
        HAVING bool_or(b.start_date > a.last_day)
        AND NOT bool_or(a.last_day + 1 BETWEEN b.start_date AND b.last_day)
    UNION SELECT business_entity_id, 'several_open' FROM open_stays
        GROUP BY business_entity_id HAVING count(*) > 1
    UNION SELECT business_entity_id, 'no_open'
        FROM employees ANTI JOIN open_stays USING (business_entity_id) WHERE current_flag
    UNION SELECT business_entity_id, 'open_after_leaving'
        FROM employees SEMI JOIN open_stays USING (business_entity_id) WHERE NOT current_flag
)
SELECT * FROM problems SEMI JOIN employees USING (business_entity_id)
