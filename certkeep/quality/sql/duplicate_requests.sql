SELECT training_request_id, first(training_request_id) OVER entries AS original_id,
    business_employee_id, course_code, enrollment_date,
    outcome IS NOT DISTINCT FROM first(outcome) OVER entries AS is_exact_copy
FROM (
    SELECT *, struct_pack(exam_date, score, certification_expiry_date, request_status) AS outcome
    FROM requests
)
WINDOW entries AS (PARTITION BY business_employee_id, course_code, enrollment_date
                   ORDER BY training_request_id)
QUALIFY training_request_id <> original_id
