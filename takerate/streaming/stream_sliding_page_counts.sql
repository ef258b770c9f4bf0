-- uses: request_windows
SELECT window_start, path, count(*) AS n_views FROM request_windows WHERE age < 10 AND path IS NOT NULL GROUP BY ALL
