-- uses: orders_clean, unattributed_orders, sold_lines
SELECT month, outcome, count(*) AS n_rows, CAST(sum(vr_total_pago) AS DECIMAL(18, 2)) AS paid,
       count(*) / sum(count(*)) OVER (PARTITION BY month) AS row_share
FROM (
    SELECT strftime(o."partition", '%Y-%m') AS month, o.vr_total_pago,
           CASE WHEN EXISTS (FROM sold_lines s WHERE s.id_pedido = o.id_pedido AND s.id_parceiro = o.id_parceiro)
                THEN 'charged' ELSE coalesce(reason, 'unknown_category_or_place') END AS outcome
    FROM orders_clean o LEFT JOIN unattributed_orders USING (id_pedido, id_parceiro)
)
GROUP BY month, outcome
