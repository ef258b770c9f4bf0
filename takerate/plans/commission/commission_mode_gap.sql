-- uses: flat_rate_daily_totals, monthly_commission_documented
WITH written AS (
    SELECT id_parceiro, strftime("partition", '%Y-%m') AS month,
           CAST(sum(commission) AS DECIMAL(18, 2)) AS written_commission, CAST(sum(bonus) AS BIGINT) AS written_bonus
    FROM flat_rate_daily_totals
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY ALL
),
documented AS (
    SELECT id_parceiro, commission_month_reference AS month,
           partner_commission_without_bonus AS documented_commission, partner_bonus AS documented_bonus
    FROM monthly_commission_documented
)
SELECT *, CAST(coalesce(written_commission - written_bonus, 0) - coalesce(documented_commission - documented_bonus, 0)
               AS DECIMAL(18, 2)) AS payable_gap
FROM written FULL JOIN documented USING (id_parceiro, month)
