-- uses: orders_clean, order_items_clean
SELECT DISTINCT id_cliente, id_produto, "partition" AS day FROM orders_clean JOIN order_items_clean USING (id_pedido)
