SELECT business_employee_id, course_code, cmd_id, enrollment_date, department_id
FROM (${enroll_employees})
