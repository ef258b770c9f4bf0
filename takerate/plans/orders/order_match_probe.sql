-- uses: orders_clean, order_items_clean, untrackable_orders
SELECT id_parceiro, id_produto, quantidade, vr_unitario, concat(id_pedido, id_produto, id_parceiro) AS order_unique_id,
       id_pedido, id_cliente, id_filial, vr_total_pago, "partition"
FROM orders_clean JOIN order_items_clean USING (id_pedido)
WHERE id_pedido = (SELECT min(id_pedido) FROM untrackable_orders) AND line_total = vr_total_pago
