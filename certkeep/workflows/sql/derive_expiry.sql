WITH derived AS (
    SELECT x.cmd_id, training_request_id,
        CASE WHEN x.score >= 70 AND c.validity_months
                BETWEEN 1 AND date_diff('month', x.exam_date, DATE '9999-12-31')
             THEN (x.exam_date + to_months(c.validity_months))::DATE END AS derived_expiry,
        x.certification_expiry_date AS sent_expiry
    FROM (SELECT DISTINCT * FROM exam_results) x
    LEFT JOIN requests r USING (training_request_id)
    LEFT JOIN courses c USING (course_code)
)
SELECT *, derived_expiry IS NOT DISTINCT FROM sent_expiry AS agrees FROM derived
