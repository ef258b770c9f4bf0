-- uses: order_items_clean, product_categories
SELECT *, CAST(rank() OVER (PARTITION BY id_categoria ORDER BY revenue DESC) AS INTEGER) AS revenue_rank,
       revenue / nullif(sum(revenue) OVER (PARTITION BY id_categoria), 0) AS revenue_share
FROM (
    SELECT id_produto, id_categoria, CAST(sum(line_total) AS DECIMAL(18, 2)) AS revenue,
           CAST(sum(quantidade) AS BIGINT) AS units
    FROM order_items_clean JOIN product_categories USING (id_produto)
    GROUP BY ALL
)
QUALIFY revenue_rank <= 10
