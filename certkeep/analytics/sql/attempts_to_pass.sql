WITH exams AS (
    SELECT *, row_number() OVER (PARTITION BY business_employee_id, course_code
                                 ORDER BY exam_date, training_request_id) AS attempt
    FROM requests WHERE exam_date IS NOT NULL AND score BETWEEN 0 AND 100
),
learners AS (
    SELECT course_code, min(attempt) FILTER (score >= 70) AS attempts,
        min(exam_date) FILTER (score >= 70) - min(exam_date) AS days
    FROM exams GROUP BY business_employee_id, course_code
)
SELECT course_code, count(*) AS learner_count, count(attempts) AS passed_count,
    count(*) FILTER (attempts = 1) AS first_try_count, avg(attempts) AS mean_attempts,
    avg(days) AS mean_days
FROM learners
GROUP BY course_code
