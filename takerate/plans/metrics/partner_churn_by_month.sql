-- uses: partner_months
WITH calendar AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS month_start
    FROM partner_months
),
counted AS (
    SELECT month_start, count(id_parceiro) AS n_active, count(id_parceiro) FILTER (earlier IS NULL) AS n_new,
           count(*) FILTER (earlier = month_start - INTERVAL 1 MONTH) AS n_retained
    FROM calendar LEFT JOIN (
        SELECT *, lag(month_start) OVER (PARTITION BY id_parceiro ORDER BY month_start) AS earlier FROM partner_months
    ) USING (month_start)
    GROUP BY month_start
)
SELECT strftime(month_start, '%Y-%m') AS month, n_active, n_new, n_retained,
       n_active - n_new - n_retained AS n_returned,
       n_before - n_retained AS n_lost, (n_before - n_retained) / nullif(n_before, 0) AS churn_rate
FROM (SELECT *, lag(n_active, 1, 0) OVER (ORDER BY month_start) AS n_before FROM counted)
