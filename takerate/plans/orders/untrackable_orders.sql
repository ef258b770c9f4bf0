-- uses: orders_clean, order_items_clean, multi_partner_orders
SELECT id_pedido, count(DISTINCT line_total) AS n_amounts, count(DISTINCT id_produto) AS n_products
FROM orders_clean JOIN order_items_clean USING (id_pedido) JOIN multi_partner_orders USING (id_pedido)
WHERE line_total = vr_total_pago
GROUP BY id_pedido
HAVING n_amounts < n_products
