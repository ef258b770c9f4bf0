-- uses: baskets
WITH RECURSIVE total AS (SELECT count(DISTINCT id_pedido) FROM baskets),
frequent AS (
    FROM baskets QUALIFY count(*) OVER (PARTITION BY id_produto) * 500 >= greatest((FROM total), 5 * 500)
),
holders (items, id_pedido) AS (
    SELECT [id_produto], id_pedido FROM frequent
    UNION ALL
    SELECT list_append(items, id_produto), id_pedido
    FROM holders JOIN frequent USING (id_pedido)
    WHERE id_produto > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, id_produto) * 500 >= greatest((FROM total), 5 * 500)
),
itemsets AS (SELECT items, count(*) AS n FROM holders GROUP BY items),
rules AS (
    SELECT [item FOR item IN items IF item <> consequent] AS antecedent, consequent, n AS n_baskets
    FROM (SELECT *, unnest(items) AS consequent FROM itemsets)
)
SELECT rules.*, n_baskets / (FROM total) AS support, n_baskets / a.n AS confidence,
       n_baskets / a.n / (c.n / (FROM total)) AS lift
FROM rules JOIN itemsets a ON a.items = antecedent JOIN itemsets c ON c.items = [consequent]
WHERE 5 * n_baskets >= 3 * a.n
