SELECT *, count(*) AS finding_count FROM (
    SELECT table_name, rule, column_name AS subject FROM (${check_columns})
    UNION ALL SELECT table_name, rule, NULL FROM (${check_row_rules})
    UNION ALL SELECT table_name, 'repeated_key', key_name FROM (${check_unique_keys})
    UNION ALL SELECT table_name, 'orphan', column_name FROM (${check_foreign_keys})
)
WHERE table_name NOT IN ('enrollment_commands', 'exam_results', 'review_commands')
GROUP BY ALL
