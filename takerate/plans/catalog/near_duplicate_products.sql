-- uses: product_terms
WITH members AS (
    SELECT id_produto, term, count(*) OVER (PARTITION BY id_produto) AS size
    FROM (SELECT DISTINCT id_produto, term FROM product_terms)
    QUALIFY size >= 3
)
SELECT id_a, id_b, (n_either - n_common) / n_either AS distance
FROM (
    SELECT a.id_produto AS id_a, b.id_produto AS id_b, count(*) AS n_common, max(a.size + b.size) - count(*) AS n_either
    FROM members a JOIN members b ON a.term = b.term AND a.id_produto < b.id_produto
    GROUP BY ALL
)
WHERE 5 * (n_either - n_common) < 3 * n_either
