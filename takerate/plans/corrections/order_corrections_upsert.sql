-- uses: orders_clean, delivered_orders
WITH winners AS (
    FROM (FROM orders_clean UNION ALL BY NAME FROM delivered_orders)
    QUALIFY row_number() OVER (PARTITION BY id_pedido, id_parceiro ORDER BY nr_remessa DESC NULLS LAST) = 1
)
SELECT w.*,
       CASE WHEN o.dt_pedido IS NULL THEN 'inserted'
            WHEN (w.dt_pedido, w.id_cliente, w.id_filial, w.vr_total_pago)
               = (o.dt_pedido, o.id_cliente, o.id_filial, o.vr_total_pago) THEN 'unchanged'
            ELSE 'updated' END AS action
FROM winners w LEFT JOIN orders_clean o USING (id_pedido, id_parceiro)
