-- Every request with its score class and the labels that the reports give it.
SELECT *,
    CASE WHEN score IS NULL THEN 'Not Graded'
         WHEN score >= 70 THEN 'Pass'
         WHEN score >= 50 THEN 'Conditional'
         ELSE 'Fail' END AS score_class,
    CASE WHEN certification_expiry_date IS NULL THEN 'N/A'
         WHEN certification_expiry_date < DATE '2025-01-01' THEN 'Expired'
         WHEN certification_expiry_date <= DATE '2025-01-31' THEN 'Expiring Soon'
         ELSE 'Valid' END AS certification_health,
    certification_health IN ('Expired', 'Expiring Soon') AS is_due,
    request_status IN ('Pending', 'Expired') OR (request_status = 'Completed' AND is_due)
        AS needs_action,
    CASE request_status
         WHEN 'Pending' THEN 'Awaiting Exam'
         WHEN 'Expired' THEN 'Renewal Required'
         ELSE if(is_due, 'Expiring Within 30 Days', 'Review Needed') END AS action_needed,
    CASE request_status
         WHEN 'Pending' THEN 'In Progress'
         WHEN 'Completed' THEN if(certification_health = 'Expired', 'Expired', 'Compliant')
         WHEN 'Failed' THEN 'Failed'
         WHEN 'Expired' THEN 'Expired'
         ELSE 'Unknown' END AS compliance_status,
    CASE WHEN request_status = 'Pending' THEN 'In Progress'
         WHEN request_status IN ('Failed', 'Expired') THEN 'Non-Compliant'
         WHEN compliance_status = 'Compliant' AND certification_health <> 'N/A' THEN 'Compliant'
         ELSE 'Review' END AS compliance_flag
FROM requests
