-- uses: orders_clean, order_items_clean, multi_partner_orders, untrackable_orders
SELECT id_pedido, id_parceiro, id_produto, quantidade, vr_unitario, id_cliente, id_filial, "partition",
       vr_total_pago, line_total
FROM orders_clean JOIN order_items_clean USING (id_pedido)
WHERE id_pedido NOT IN (SELECT id_pedido FROM untrackable_orders)
  AND (line_total = vr_total_pago OR id_pedido NOT IN (SELECT id_pedido FROM multi_partner_orders))
