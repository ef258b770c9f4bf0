-- uses: access_log_parse, category_rates
SELECT window_start,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY score DESC, id_categoria) AS INTEGER) AS "position",
       id_categoria, n_views, score
FROM (
    SELECT ts - to_seconds(second(ts) % 5) AS window_start, id_categoria, count(*) AS n_views,
           CAST(sum(rate) AS DECIMAL(18, 2)) AS score
    FROM access_log_parse JOIN category_rates ON path = concat('/categoria/', id_categoria)
    GROUP BY ALL
)
QUALIFY "position" <= 5
