SELECT date_trunc('month', enrollment_date)::DATE AS cohort_month, course_code,
    count(*) AS enrolled_count, count(*) FILTER (wait >= 0) AS examined_count,
    count(*) FILTER (wait BETWEEN 0 AND 30) AS within_30_count,
    count(*) FILTER (wait >= 0 AND score BETWEEN 70 AND 100) AS passed_count,
    median(wait) FILTER (wait >= 0) AS median_wait
FROM (SELECT *, exam_date - enrollment_date AS wait FROM requests)
GROUP BY ALL
