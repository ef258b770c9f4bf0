-- uses: acquisitions, item_attribution
WITH gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY id_parceiro, id_produto, id_cliente ORDER BY day) AS gap
    FROM (SELECT DISTINCT id_parceiro, id_produto, id_cliente, "partition" AS day FROM item_attribution)
),
repurchases AS (
    SELECT id_parceiro, id_produto, count(DISTINCT id_cliente) AS n_customers,
           count(DISTINCT id_cliente) FILTER (gap IS NOT NULL) AS n_returning, count(gap) AS n_gaps,
           avg(gap) AS mean_days, quantile_cont(gap, 0.5) AS median_days
    FROM gaps
    GROUP BY ALL
),
won AS (
    SELECT id_parceiro, id_produto, count(*) AS n, count(*) FILTER (is_gold) AS gold,
           count(*) FILTER (is_gold AND returned) AS gold_returned
    FROM acquisitions
    JOIN (SELECT DISTINCT id_pedido, id_parceiro, id_produto FROM item_attribution) USING (id_pedido, id_parceiro)
    GROUP BY ALL
)
SELECT repurchases.*, coalesce(n, 0) AS n_acquired, coalesce(gold, 0) AS n_gold, gold / n AS gold_share,
       coalesce(gold_returned, 0) AS n_gold_returned
FROM repurchases LEFT JOIN won USING (id_parceiro, id_produto)
