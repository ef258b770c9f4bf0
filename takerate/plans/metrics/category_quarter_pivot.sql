-- uses: orders_clean, order_items_clean, product_categories
SELECT id_categoria, CAST(year(day) AS INTEGER) AS year,
       CAST(sum(line_total) FILTER (quarter(day) = 1) AS DECIMAL(18, 2)) AS q1,
       CAST(sum(line_total) FILTER (quarter(day) = 2) AS DECIMAL(18, 2)) AS q2,
       CAST(sum(line_total) FILTER (quarter(day) = 3) AS DECIMAL(18, 2)) AS q3,
       CAST(sum(line_total) FILTER (quarter(day) = 4) AS DECIMAL(18, 2)) AS q4,
       CAST(sum(line_total) AS DECIMAL(18, 2)) AS total
FROM order_items_clean
JOIN (SELECT id_pedido, min("partition") AS day FROM orders_clean GROUP BY 1) USING (id_pedido)
LEFT JOIN product_categories USING (id_produto)
GROUP BY ALL
