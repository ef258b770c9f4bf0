-- uses: purchases
SELECT id_produto, count(DISTINCT id_cliente) AS n_customers,
       count(DISTINCT id_cliente) FILTER (gap IS NOT NULL) AS n_returning, count(gap) AS n_gaps,
       avg(gap) AS mean_days, quantile_cont(gap, 0.5) AS median_days
FROM (SELECT *, day - lag(day) OVER (PARTITION BY id_produto, id_cliente ORDER BY day) AS gap FROM purchases)
GROUP BY id_produto
