-- uses: source_cells
SELECT table_name, partition_value, count(*) // count(DISTINCT column_name) AS n_rows,
       CAST(coalesce(sum(length(value)), 0) AS BIGINT) AS n_chars
FROM source_cells
GROUP BY ALL
