-- uses: normalized_orders_documented, monthly_commission_documented
SELECT *, commission / nullif(revenue, 0) AS commission_share, payable / nullif(revenue, 0) AS payable_share
FROM (
    SELECT id_parceiro, strftime("partition", '%Y-%m') AS month,
           CAST(sum(order_partner_value) AS DECIMAL(18, 2)) AS revenue
    FROM normalized_orders_documented
    GROUP BY ALL
) JOIN (
    SELECT id_parceiro, commission_month_reference AS month, partner_commission_without_bonus AS commission,
           partner_commission_with_bonus AS payable
    FROM monthly_commission_documented
) USING (id_parceiro, month)
