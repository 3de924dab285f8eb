SELECT * FROM (${training_history})
WHERE business_employee_id IN (SELECT business_employee_id FROM enrollment_commands)
