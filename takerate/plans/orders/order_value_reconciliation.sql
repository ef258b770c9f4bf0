-- uses: orders_clean, order_items_clean
WITH payments AS (SELECT id_pedido, CAST(sum(vr_total_pago) AS DECIMAL(18, 2)) AS paid FROM orders_clean GROUP BY 1),
goods AS (SELECT id_pedido, CAST(sum(line_total) AS DECIMAL(18, 2)) AS item_value FROM order_items_clean GROUP BY 1)
SELECT id_pedido, paid, item_value, CAST(coalesce(paid, 0) - coalesce(item_value, 0) AS DECIMAL(18, 2)) AS difference,
       CASE WHEN item_value IS NULL THEN 'no_items'
            WHEN paid IS NULL THEN 'no_order'
            WHEN paid > item_value THEN 'overpaid'
            ELSE 'underpaid' END AS status
FROM payments FULL JOIN goods USING (id_pedido)
WHERE paid IS DISTINCT FROM item_value
