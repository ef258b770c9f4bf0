-- uses: product_neighbours
WITH RECURSIVE best (id_produto, distance, hops) USING KEY (id_produto) AS (
    (SELECT src, CAST(0 AS DOUBLE), 0 FROM product_neighbours ORDER BY degree DESC, src LIMIT 1)
    UNION ALL
    SELECT dst, min(least(b.distance + 1 / n_orders, known.distance)), min(least(b.hops + 1, known.hops))
    FROM best b
    JOIN product_neighbours ON src = b.id_produto
    LEFT JOIN recurring.best known ON known.id_produto = dst
    WHERE known.hops IS NULL OR b.distance + 1 / n_orders < known.distance
    GROUP BY dst
)
SELECT * FROM (SELECT DISTINCT src AS id_produto FROM product_neighbours) LEFT JOIN best USING (id_produto)
