WITH month_ends AS (
    SELECT last_day(month) AS month_end
    FROM generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) s(month)
),
owed AS (
    SELECT DISTINCT month_end, department_id, course_code,
        business_entity_id AS business_employee_id
    FROM department_history
    JOIN month_ends ON month_end BETWEEN start_date AND coalesce(end_date, DATE '9999-12-31')
    JOIN requirements USING (department_id)
    WHERE is_required
),
held AS (
    SELECT DISTINCT month_end, course_code, business_employee_id, true AS is_met
    FROM requests JOIN month_ends ON month_end BETWEEN exam_date AND certification_expiry_date
    WHERE request_status IN ('Completed', 'Expired')
)
SELECT month_end, department_id, count(*) AS obligation_count, count(is_met) AS met_count,
    count(is_met) / count(*) AS compliance_rate
FROM owed LEFT JOIN held USING (month_end, course_code, business_employee_id)
GROUP BY ALL
