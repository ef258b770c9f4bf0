-- uses: product_terms
SELECT *, tf * ln(((SELECT count(*) FROM produto) + 1) / (df + 1)) AS weight
FROM (
    SELECT id_produto, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
    FROM product_terms
    WHERE term NOT IN ('de', 'com', 'para', 'em', 'sem')
    GROUP BY id_produto, term
)
