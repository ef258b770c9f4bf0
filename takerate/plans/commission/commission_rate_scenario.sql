-- uses: sold_lines, monthly_commission_documented
WITH sales AS (
    SELECT id_parceiro, date_trunc('month', "partition") AS month_start, sum(line_total) AS item_value
    FROM sold_lines
    GROUP BY ALL
),
charged AS (
    SELECT s.id_parceiro, strftime(s.month_start, '%Y-%m') AS commission_month_reference, s.item_value,
           CASE WHEN earlier.item_value >= 100000 THEN 3.0
                WHEN earlier.item_value >= 10000 THEN 3.5
                ELSE 4.5 END AS rate,
           round(round(CAST(s.item_value AS DECIMAL(28, 2)) * rate, 2) * 0.01, 2) AS commission
    FROM sales s LEFT JOIN sales earlier
      ON earlier.id_parceiro = s.id_parceiro AND earlier.month_start = s.month_start - INTERVAL 1 MONTH
)
SELECT id_parceiro, commission_month_reference AS month, CAST(item_value AS DECIMAL(18, 2)) AS item_value,
       CAST(rate AS DECIMAL(5, 2)) AS scenario_rate, partner_commission_with_bonus AS payable,
       CAST(commission - CAST(floor(greatest(commission, 0)) AS BIGINT) // 10000 * 100 AS DECIMAL(18, 2))
           AS scenario_payable,
       CAST(scenario_payable - payable AS DECIMAL(18, 2)) AS payable_change
FROM charged JOIN monthly_commission_documented USING (id_parceiro, commission_month_reference)
