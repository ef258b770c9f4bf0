-- uses: orders_clean
WITH counted AS (
    SELECT id_parceiro, strftime(first_day, '%Y-%m') AS cohort_month,
           CAST(date_diff('month', first_day, "partition") AS INTEGER) AS month_offset,
           count(DISTINCT id_cliente) AS n_customers
    FROM (SELECT *, min("partition") OVER (PARTITION BY id_parceiro, id_cliente) AS first_day FROM orders_clean)
    GROUP BY ALL
)
SELECT c.*, f.n_customers AS cohort_size, c.n_customers / f.n_customers AS retention
FROM counted c JOIN counted f USING (id_parceiro, cohort_month)
WHERE f.month_offset = 0
