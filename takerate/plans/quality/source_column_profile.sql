-- uses: source_cells
SELECT table_name, column_name, count(*) AS n_rows, count(*) - count(value) AS n_missing,
       count(DISTINCT value) AS n_distinct, CAST(min(length(value)) AS INTEGER) AS min_length,
       CAST(max(length(value)) AS INTEGER) AS max_length, first(value ORDER BY copies DESC, value) AS top_value,
       nullif(max(copies), 0) AS top_rows
FROM (SELECT *, count(value) OVER (PARTITION BY table_name, column_name, value) AS copies FROM source_cells)
GROUP BY ALL
