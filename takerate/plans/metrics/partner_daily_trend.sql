-- uses: orders_clean
WITH RECURSIVE sales AS (
    SELECT id_parceiro, "partition" AS day, CAST(sum(vr_total_pago) AS DECIMAL(18, 2)) AS revenue
    FROM orders_clean
    GROUP BY ALL
),
series (id_parceiro, day, last_day, revenue, smoothed) AS (
    SELECT id_parceiro, min(day), max(day), arg_min(revenue, day), CAST(arg_min(revenue, day) AS DOUBLE)
    FROM sales
    GROUP BY id_parceiro
    UNION ALL
    SELECT s.id_parceiro, s.day + 1, last_day, coalesce(n.revenue, 0),
           0.2 * CAST(coalesce(n.revenue, 0) AS DOUBLE) + 0.8 * smoothed
    FROM series s LEFT JOIN sales n ON n.id_parceiro = s.id_parceiro AND n.day = s.day + 1
    WHERE s.day < last_day
)
SELECT id_parceiro, day, revenue,
       CAST(sum(revenue) OVER (PARTITION BY id_parceiro ORDER BY day ROWS 6 PRECEDING) AS DECIMAL(18, 2)) AS revenue_7d,
       max(revenue) OVER (PARTITION BY id_parceiro ORDER BY day ROWS 27 PRECEDING) AS peak_28d, smoothed
FROM series
