-- uses: product_neighbours
WITH RECURSIVE scores (iteration, id_produto, degree, score) AS (
    SELECT DISTINCT 0, src, degree, CAST(1 AS DOUBLE) FROM product_neighbours
    UNION ALL
    SELECT iteration + 1, dst, count(*), 0.15 + 0.85 * sum(score / s.degree)
    FROM scores s JOIN product_neighbours ON src = id_produto
    WHERE iteration < 10
    GROUP BY ALL
)
SELECT id_produto, degree, score FROM scores WHERE iteration = 10
