-- uses: request_windows
SELECT *, n_errors / n_requests AS error_rate, 20 * n_errors > n_requests AS alert
FROM (
    SELECT window_start, cep, count(*) AS n_requests, count(*) FILTER (status <> 200) AS n_errors
    FROM request_windows
    GROUP BY ALL
)
