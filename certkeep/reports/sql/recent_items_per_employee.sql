SELECT business_employee_id,
    row_number() OVER (PARTITION BY business_employee_id ORDER BY queue_id DESC)::INT AS recency,
    queue_id, course_code, expiry_date, queue_status
FROM expiry_queue
QUALIFY recency <= 3
