-- uses: orders_clean
WITH sides AS (
    SELECT strftime("partition", '%Y-%m') AS month, vr_total_pago, 1 AS own FROM orders_clean
    UNION ALL SELECT strftime("partition" + INTERVAL 1 MONTH, '%Y-%m'), vr_total_pago, 0 FROM orders_clean
),
compared AS (
    SELECT month, own,
           sum(own) OVER up_to / sum(own) OVER whole - sum(1 - own) OVER up_to / sum(1 - own) OVER whole AS gap
    FROM sides
    WINDOW whole AS (PARTITION BY month), up_to AS (PARTITION BY month ORDER BY vr_total_pago)
)
SELECT month, CAST(sum(own) AS BIGINT) AS n, CAST(sum(1 - own) AS BIGINT) AS n_before, max(abs(gap)) AS statistic,
       statistic > 1.628 * sqrt(1 / n + 1 / n_before) AS drifted
FROM compared
GROUP BY month
HAVING n > 0 AND n_before > 0
