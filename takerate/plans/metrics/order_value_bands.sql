-- uses: orders_clean
WITH bands AS (
    SELECT month, CAST(band AS INTEGER) AS band, limits[band + 1] AS lower_limit, limits[band + 2] AS upper_limit
    FROM (
        SELECT month, unnest(range(9)) AS band,
               CAST([NULL, 0, 50, 100, 250, 500, 1000, 5000, 50000, NULL] AS DECIMAL(18, 2)[]) AS limits
        FROM (SELECT DISTINCT strftime("partition", '%Y-%m') AS month FROM orders_clean)
    )
)
SELECT *,
       sum(n_rows) OVER (PARTITION BY month ORDER BY band) / sum(n_rows) OVER (PARTITION BY month) AS cumulative_share
FROM (
    SELECT bands.*, count(id_pedido) AS n_rows, CAST(coalesce(sum(vr_total_pago), 0) AS DECIMAL(18, 2)) AS revenue
    FROM bands LEFT JOIN orders_clean
      ON month = strftime("partition", '%Y-%m')
     AND coalesce(vr_total_pago >= lower_limit, true) AND coalesce(vr_total_pago < upper_limit, true)
    GROUP BY ALL
)
