-- uses: purchases, product_categories
WITH RECURSIVE steps AS (
    SELECT DISTINCT id_cliente, id_categoria, day FROM purchases JOIN product_categories USING (id_produto)
),
total AS (SELECT count(DISTINCT id_cliente) FROM steps),
followers (pattern, id_cliente, reached) AS (
    SELECT DISTINCT CAST([] AS BIGINT[]), id_cliente, DATE '1800-01-01' FROM steps
    UNION ALL
    SELECT list_append(pattern, id_categoria), id_cliente, min(day)
    FROM followers JOIN steps USING (id_cliente)
    WHERE day > reached AND len(pattern) < 5
    GROUP BY pattern, id_categoria, id_cliente
    QUALIFY count(*) OVER (PARTITION BY pattern, id_categoria) * 50 >= greatest((FROM total), 5 * 50)
)
SELECT pattern, count(*) AS n_customers, count(*) / (FROM total) AS support
FROM followers
WHERE len(pattern) > 0
GROUP BY pattern
