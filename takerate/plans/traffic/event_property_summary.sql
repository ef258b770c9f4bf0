SELECT event_type, CAST(ts AS DATE) AS day, count(*) AS n_events, count(*) - count(k) AS n_missing,
       CAST(sum(k) AS BIGINT) AS sum_k, list_sort(list_distinct(list(k))) AS k_values
FROM (
    SELECT *, CASE WHEN json_type(parsed, '$.k') IN ('BIGINT', 'UBIGINT')
                   THEN TRY_CAST(json_extract_string(parsed, '$.k') AS INTEGER) END AS k
    FROM (SELECT *, TRY_CAST(props AS JSON) AS parsed FROM events)
)
GROUP BY ALL
