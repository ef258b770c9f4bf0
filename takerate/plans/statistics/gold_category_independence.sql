-- uses: purchases, product_categories, gold_customers
WITH bought AS (
    SELECT id_categoria, id_cliente IN (FROM gold_customers) AS is_gold
    FROM purchases JOIN product_categories USING (id_produto)
),
cells AS (
    SELECT id_categoria, is_gold, count(bought.is_gold) AS observed
    FROM (SELECT id_categoria, unnest((SELECT list(DISTINCT is_gold) FROM bought)) AS is_gold FROM bought GROUP BY 1)
    LEFT JOIN bought USING (id_categoria, is_gold)
    GROUP BY ALL
),
compared AS (
    SELECT *, sum(observed) OVER (PARTITION BY id_categoria) * sum(observed) OVER (PARTITION BY is_gold)
              / sum(observed) OVER () AS expected
    FROM cells
)
SELECT *, sum((observed - expected) ** 2 / expected) OVER () AS chi_square,
       (count(DISTINCT id_categoria) OVER () - 1) * (count(DISTINCT is_gold) OVER () - 1) AS degrees_of_freedom
FROM compared
