-- uses: order_items_clean, product_categories
WITH points AS (
    SELECT id_categoria, CAST(vr_unitario AS DOUBLE) AS x, quantidade AS y
    FROM order_items_clean JOIN product_categories USING (id_produto)
    WHERE vr_unitario > 0 AND quantidade > 0
),
ranked AS (
    SELECT *,
           rank() OVER (category ORDER BY x) + (count(*) OVER (PARTITION BY id_categoria, x) - 1) / 2 AS x_rank,
           rank() OVER (category ORDER BY y) + (count(*) OVER (PARTITION BY id_categoria, y) - 1) / 2 AS y_rank
    FROM points
    WINDOW category AS (PARTITION BY id_categoria)
)
SELECT id_categoria, count(*) AS n, covar_samp(x, y) AS covariance,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x_rank, y_rank) END AS spearman,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept
FROM ranked
GROUP BY id_categoria
