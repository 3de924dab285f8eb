SELECT r.department_id, queue_status,
    CASE WHEN wait <= 120 THEN 'to_120' WHEN wait <= 180 THEN 'to_180'
         WHEN wait <= 365 THEN 'to_365' ELSE 'over_365' END AS age_band,
    count(*) AS item_count, count(DISTINCT q.business_employee_id) AS employee_count,
    max(wait)::INT AS longest_wait, avg(wait) AS mean_wait
FROM (SELECT *, DATE '2025-01-01' - queued_date::DATE AS wait FROM expiry_queue) q
LEFT JOIN requests r USING (training_request_id)
WHERE queue_status IN ('Pending Review', 'Notified')
GROUP BY ALL
