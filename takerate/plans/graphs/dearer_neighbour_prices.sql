-- uses: product_neighbours, order_items_clean
WITH prices AS (SELECT id_produto, max(vr_unitario) AS price FROM order_items_clean GROUP BY 1)
SELECT own.id_produto, own.price, count(*) AS n_dearer, avg(other.price) AS mean_dearer_price
FROM product_neighbours JOIN prices own ON own.id_produto = src JOIN prices other ON other.id_produto = dst
WHERE other.price > own.price
GROUP BY ALL
