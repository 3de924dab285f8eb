SELECT business_entity_id, department_id, start_date
FROM department_history
WHERE end_date IS NULL
QUALIFY row_number() OVER (
    PARTITION BY business_entity_id ORDER BY start_date DESC, department_id) = 1
