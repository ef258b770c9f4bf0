-- uses: validation_report
SELECT table_name, count(*) AS n_checks,
       coalesce(list_sort(list(column_name || ':' || check_name) FILTER (NOT passed)), []) AS failed_checks,
       bool_and(passed) AS loaded, CASE WHEN bool_and(passed) THEN max(n_rows) ELSE 0 END AS n_rows_stored
FROM validation_report
GROUP BY table_name
UNION ALL
SELECT 'estado', 0, [], true, count(*) FROM estado
