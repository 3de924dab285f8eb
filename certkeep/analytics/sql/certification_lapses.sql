-- A lapse starts on an uncovered day right after an expiry, and ends before the next exam.
WITH spans AS (${certificates}),
lapses AS (
    SELECT business_employee_id, course_code, a.expiry + 1 AS lapse_start,
        least(min(b.exam_date - 1) FILTER (b.exam_date > a.expiry), DATE '2025-01-01') AS lapse_end
    FROM spans a JOIN spans b USING (business_employee_id, course_code)
    WHERE a.expiry < DATE '2025-01-01'
    GROUP BY business_employee_id, course_code, a.expiry
    HAVING NOT bool_or(a.expiry + 1 BETWEEN b.exam_date AND b.expiry)
)
SELECT *, (lapse_end - lapse_start + 1)::INT AS lapse_days,
    lapse_end = DATE '2025-01-01' AS is_ongoing
FROM lapses
