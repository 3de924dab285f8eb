SELECT queue_id, business_employee_id, notification_type, message_text
FROM (${notify_expiry_queue})
