WITH flags AS (
    SELECT d.department_id, d.name AS department_name,
        count(*) FILTER (compliance_flag = 'Compliant') AS compliant_count,
        count(*) FILTER (compliance_flag = 'In Progress') AS in_progress_count,
        count(*) FILTER (compliance_flag = 'Non-Compliant') AS non_compliant_count,
        count(*) FILTER (compliance_flag = 'Review') AS review_count
    FROM departments d FULL JOIN (${detailed_requests}) r ON r.department_id = d.department_id
    GROUP BY ALL
)
SELECT flags.*, coalesce(missing_count, 0) AS missing_count
FROM flags LEFT JOIN (${department_gaps}) USING (department_id)
