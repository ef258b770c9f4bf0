-- uses: commission_share, partner_months
WITH followed AS (
    SELECT *, CAST(month || '-01' AS DATE) + INTERVAL 1 MONTH AS month_start FROM commission_share WHERE revenue > 0
)
SELECT CAST(floor(CAST(payable * 100 AS HUGEINT) * 100 / CAST(f.revenue * 100 AS HUGEINT)) AS BIGINT)
           AS payable_percent,
       count(*) AS n_partner_months, count(*) - count(p.revenue) AS n_lost,
       1 - count(p.revenue) / count(*) AS churn_rate
FROM followed f LEFT JOIN partner_months p USING (id_parceiro, month_start)
WHERE last_day(month_start) <= (SELECT max("partition") FROM orders_clean)
GROUP BY ALL
