-- uses: orders_clean
SELECT id_parceiro, date_trunc('month', dt_pedido) AS month_start, CAST(sum(vr_total_pago) AS DECIMAL(18, 2)) AS revenue
FROM orders_clean
GROUP BY ALL
