-- uses: access_log_parse
WITH marked AS (
    SELECT id_cliente, ts, ts > lag(ts) OVER (PARTITION BY id_cliente ORDER BY ts) + INTERVAL 10 SECOND AS opens
    FROM access_log_parse
    WHERE id_cliente IS NOT NULL
)
SELECT id_cliente, min(ts) AS session_start, max(ts) AS session_end,
       date_diff('millisecond', min(ts), max(ts)) AS duration_ms, count(*) AS n_requests
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY id_cliente ORDER BY ts) AS nth FROM marked)
GROUP BY id_cliente, nth
