-- uses: flat_rate_daily_totals
SELECT id_parceiro, strftime("partition", '%Y-%-m') AS commission_month_reference,
       CAST(commission AS DOUBLE) AS partner_commission_without_bonus, bonus AS partner_bonus,
       CAST(commission - bonus AS DOUBLE) AS partner_commission_with_bonus
FROM flat_rate_daily_totals
