-- uses: baskets, product_neighbours
WITH RECURSIVE smallest (id_produto, component) USING KEY (id_produto) AS (
    SELECT DISTINCT id_produto, id_produto FROM baskets
    UNION ALL
    SELECT dst, min(s.component)
    FROM smallest s
    JOIN product_neighbours ON src = s.id_produto
    JOIN recurring.smallest known ON known.id_produto = dst
    WHERE s.component < known.component
    GROUP BY dst
)
SELECT *, count(*) OVER (PARTITION BY component) AS component_size FROM smallest
