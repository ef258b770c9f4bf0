-- uses: orders_clean
SELECT id_parceiro, count(*) AS n_sale_days, max(day) AS last_sale,
       CAST((SELECT max("partition") FROM orders_clean) - max(day) AS INTEGER) AS days_silent,
       avg(gap) AS usual_gap_days
FROM (
    SELECT *, day - lag(day) OVER (PARTITION BY id_parceiro ORDER BY day) AS gap
    FROM (SELECT DISTINCT id_parceiro, "partition" AS day FROM orders_clean)
)
GROUP BY id_parceiro
HAVING n_sale_days >= 5 AND days_silent * count(gap) > 5 * sum(gap)
