WITH held AS (
    SELECT business_employee_id, course_code, exam_date, certification_expiry_date AS expiry
    FROM requests JOIN employees ON business_entity_id = business_employee_id
    WHERE current_flag AND request_status IN ('Completed', 'Expired')
        AND exam_date <= DATE '2025-01-01' AND certification_expiry_date >= exam_date
), cases AS (
    SELECT old.course_code, min(later.exam_date) IS NOT NULL AS renewed,
        greatest(coalesce(min(later.exam_date), DATE '2025-01-01') - old.expiry, 0) AS duration
    FROM held old
    LEFT JOIN held later ON later.business_employee_id = old.business_employee_id
        AND later.course_code = old.course_code AND later.expiry > old.expiry
    WHERE old.expiry < DATE '2025-01-01'
    GROUP BY old.business_employee_id, old.course_code, old.expiry
), days AS (
    SELECT course_code, duration, count(*) AS ended, count(*) FILTER (renewed) AS renewals,
        (SELECT count(*) FROM cases waiting
         WHERE waiting.course_code = c.course_code AND waiting.duration >= c.duration) AS waiting
    FROM cases c
    GROUP BY course_code, duration
)
SELECT course_code, horizon_days, sum(ended)::BIGINT AS case_count,
    sum(if(duration <= horizon_days, renewals, 0))::BIGINT AS renewed_count,
    1 - product(if(duration <= horizon_days, 1 - renewals / waiting, 1)) AS renewal_rate
FROM days, (VALUES (0), (30), (90), (180), (365)) horizons(horizon_days)
GROUP BY ALL
