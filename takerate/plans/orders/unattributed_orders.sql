-- uses: orders_clean, order_items_clean, untrackable_orders, item_attribution
SELECT id_pedido, id_parceiro, "partition", vr_total_pago,
       CASE WHEN id_pedido NOT IN (SELECT id_pedido FROM order_items_clean) THEN 'no_items'
            WHEN id_pedido IN (SELECT id_pedido FROM untrackable_orders) THEN 'tie'
            ELSE 'no_match' END AS reason
FROM orders_clean ANTI JOIN item_attribution USING (id_pedido, id_parceiro)
