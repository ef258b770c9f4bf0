-- uses: orders_clean
SELECT *, CAST(ntile(5) OVER (ORDER BY last_day, id_cliente) AS INTEGER) AS recency_score,
       CAST(ntile(5) OVER (ORDER BY n_orders, id_cliente) AS INTEGER) AS frequency_score,
       CAST(ntile(5) OVER (ORDER BY spent, id_cliente) AS INTEGER) AS spending_score
FROM (
    SELECT id_cliente, max("partition") AS last_day, count(DISTINCT id_pedido) AS n_orders,
           CAST(sum(vr_total_pago) AS DECIMAL(18, 2)) AS spent
    FROM orders_clean
    GROUP BY id_cliente
)
