-- uses: baskets
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY id_produto) AS n FROM baskets)
SELECT a.id_produto AS id_a, b.id_produto AS id_b, count(*) AS n_orders, count(*) / sqrt(max(a.n * b.n)) AS cosine
FROM sized a JOIN sized b ON a.id_pedido = b.id_pedido AND a.id_produto < b.id_produto
GROUP BY ALL
