-- uses: orders_clean, order_items_clean
SELECT id_filial, month, count(DISTINCT id_pedido) AS n_orders, count(id_produto) AS n_items,
       CAST(coalesce(sum(quantidade), 0) AS BIGINT) AS units
FROM (SELECT DISTINCT id_pedido, id_filial, strftime("partition", '%Y-%m') AS month FROM orders_clean)
LEFT JOIN order_items_clean USING (id_pedido)
GROUP BY ALL
