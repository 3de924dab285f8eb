-- Requests that a sweep would queue once their expiry has passed.
SELECT * FROM requests ANTI JOIN expiry_queue USING (training_request_id)
WHERE request_status IN ('Completed', 'Failed', 'Expired')
