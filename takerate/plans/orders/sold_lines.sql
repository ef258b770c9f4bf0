-- uses: item_attribution, product_categories, category_rates
WITH places AS (
    SELECT id_filial, id_cidade, min(id_estado) AS id_estado
    FROM filial JOIN cidade USING (id_cidade) JOIN estado USING (id_estado)
    GROUP BY ALL
)
SELECT item_attribution.*, id_subcategoria, id_categoria, id_cidade, id_estado, rate,
       CAST(round(CAST(line_total AS DECIMAL(28, 2)) * rate, 2) * 0.01 AS DECIMAL(20, 4)) AS line_commission
FROM item_attribution
JOIN product_categories USING (id_produto)
JOIN category_rates USING (id_categoria)
JOIN places USING (id_filial)
