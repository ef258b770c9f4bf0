-- uses: product_terms
SELECT phrase, count(*) AS n, count(DISTINCT id_produto) AS n_products,
       row_number() OVER (ORDER BY count(*) DESC, phrase) - 1 AS phrase_index
FROM (
    SELECT id_produto, term || ' ' || lead(term) OVER (PARTITION BY id_produto ORDER BY place) AS phrase
    FROM product_terms
)
WHERE phrase IS NOT NULL
GROUP BY phrase
HAVING n_products >= 2
