WITH judged_courses AS (
    SELECT course_code, CASE
        WHEN length(course_code) > 10 OR length(course_name) > 100 THEN 'too_long'
        WHEN validity_months <= 0 THEN 'validity_range'
        WHEN trim(course_code, ' ') = '' THEN 'blank_code'
        WHEN trim(course_name, ' ') = '' THEN 'blank_name'
        WHEN is_mandatory THEN 'already_present'
        ELSE 'inserted' END AS outcome
    FROM courses
), judged_requirements AS (
    SELECT requirement_id, CASE
        WHEN department_id NOT IN (SELECT department_id FROM departments) THEN 'unknown_department'
        WHEN course_code NOT IN (
            SELECT course_code FROM judged_courses WHERE outcome IN ('inserted', 'already_present')
        ) THEN 'course_not_loaded'
        WHEN requirement_id > min(requirement_id) OVER (PARTITION BY department_id, course_code)
            THEN 'already_present'
        ELSE 'inserted' END AS outcome
    FROM requirements
)
SELECT 'courses' AS table_name, course_code AS row_key, outcome, NULL::BIGINT AS stored_id
FROM judged_courses
UNION ALL
SELECT 'requirements', requirement_id::VARCHAR, outcome,
    if(outcome = 'inserted', row_number() OVER (PARTITION BY outcome ORDER BY requirement_id), NULL)
FROM judged_requirements
