-- Spells out every day. Open stays run to one day past the last date in the table.
WITH horizon AS (SELECT max(greatest(start_date, end_date)) + 1 AS day FROM department_history),
days AS (
    SELECT business_entity_id, department_id, day FROM (
        SELECT *, unnest(generate_series(
            start_date, coalesce(end_date, (FROM horizon)), INTERVAL 1 DAY))::DATE AS day
        FROM department_history
    )
    QUALIFY row_number() OVER (
        PARTITION BY business_entity_id, day ORDER BY start_date DESC, department_id) = 1
),
runs AS (
    SELECT *, day - row_number() OVER (
        PARTITION BY business_entity_id, department_id ORDER BY day)::INT AS run
    FROM days
)
SELECT business_entity_id, department_id, min(day) AS start_date,
    nullif(max(day), (FROM horizon)) AS end_date
FROM runs
GROUP BY business_entity_id, department_id, run
