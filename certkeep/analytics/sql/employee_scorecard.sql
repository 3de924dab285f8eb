WITH states AS (
    SELECT business_employee_id, course_code,
        CASE WHEN bool_or(compliance_status = 'Compliant') THEN 'compliant'
             WHEN bool_or(compliance_status = 'In Progress') THEN 'in_progress'
             WHEN bool_or(compliance_status = 'Expired') THEN 'expired'
             WHEN bool_or(compliance_status = 'Failed') THEN 'failed' ELSE 'missing' END AS state,
        min(certification_expiry_date) FILTER (compliance_status = 'Compliant') AS expiry
    FROM (${required_training})
    LEFT JOIN (${labelled_requests}) USING (business_employee_id, course_code)
    GROUP BY ALL
)
SELECT business_entity_id AS business_employee_id, count(state) AS required_count,
    count(*) FILTER (state = 'compliant') AS compliant_count,
    count(*) FILTER (state = 'in_progress') AS in_progress_count,
    count(*) FILTER (state = 'expired') AS expired_count,
    count(*) FILTER (state = 'failed') AS failed_count,
    count(*) FILTER (state = 'missing') AS missing_count,
    count(*) FILTER (state <> 'compliant') = 0 AS fully_compliant, min(expiry) AS next_expiry
FROM employees LEFT JOIN states s ON s.business_employee_id = business_entity_id
WHERE current_flag
GROUP BY business_entity_id
