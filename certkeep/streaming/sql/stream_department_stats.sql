SELECT * FROM (${department_stats}) WHERE total_enrollments > 0
