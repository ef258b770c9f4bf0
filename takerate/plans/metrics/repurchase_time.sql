-- uses: orders_clean
SELECT id_parceiro, count(DISTINCT id_cliente) AS n_returning, count(*) AS n_gaps, avg(gap) AS mean_days,
       quantile_cont(gap, 0.5) AS median_days, quantile_cont(gap, 0.9) AS p90_days
FROM (
    SELECT *, day - lag(day) OVER (PARTITION BY id_parceiro, id_cliente ORDER BY day) AS gap
    FROM (SELECT DISTINCT id_parceiro, id_cliente, "partition" AS day FROM orders_clean)
)
WHERE gap IS NOT NULL
GROUP BY id_parceiro
