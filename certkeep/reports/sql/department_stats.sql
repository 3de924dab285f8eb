-- The mean is taken in whole millionths, so that no floating point is involved.
WITH totals AS (
    SELECT department_id, d.name AS department_name,
        count(training_request_id) AS total_enrollments,
        count(*) FILTER (request_status = 'Pending') AS pending_count,
        count(*) FILTER (request_status = 'Completed') AS completed_count,
        count(*) FILTER (request_status = 'Failed') AS failed_count,
        count(*) FILTER (request_status = 'Expired') AS expired_count,
        (sum(score) * 1000000)::HUGEINT AS millionths,
        count(score) AS n,
        count(*) FILTER (request_status = 'Completed'
            AND certification_expiry_date >= DATE '2025-01-01') AS currently_valid_certs
    FROM departments d LEFT JOIN requests USING (department_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (millionths, n, currently_valid_certs),
    ((sign(millionths) * ((2 * abs(millionths) + n) // nullif(2 * n, 0)))::DECIMAL(18, 0)
        * 0.000001)::DECIMAL(9, 6) AS average_score,
    currently_valid_certs
FROM totals
ORDER BY department_name
