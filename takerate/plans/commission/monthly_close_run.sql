-- uses: normalized_orders_documented, monthly_commission_documented
SELECT *
FROM (
    SELECT strftime("partition", '%Y-%m') AS month, count(*) AS n_order_rows,
           CAST(sum(order_partner_value) AS DECIMAL(18, 2)) AS order_value
    FROM normalized_orders_documented
    GROUP BY ALL
) JOIN (
    SELECT commission_month_reference AS month,
           CAST(sum(partner_commission_without_bonus) AS DECIMAL(18, 2)) AS order_commission, count(*) AS n_partners,
           CAST(sum(partner_bonus) AS BIGINT) AS bonus,
           CAST(sum(partner_commission_with_bonus) AS DECIMAL(18, 2)) AS payable
    FROM monthly_commission_documented
    GROUP BY ALL
) USING (month)
