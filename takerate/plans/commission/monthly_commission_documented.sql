-- uses: order_commission_documented
SELECT *, CAST(partner_commission_without_bonus - partner_bonus AS DECIMAL(18, 2)) AS partner_commission_with_bonus
FROM (
    SELECT id_parceiro, strftime("partition", '%Y-%m') AS commission_month_reference,
           CAST(sum(order_commission) AS DECIMAL(18, 2)) AS partner_commission_without_bonus,
           CAST(floor(greatest(sum(order_commission), 0)) AS BIGINT) // 10000 * 100 AS partner_bonus
    FROM order_commission_documented
    GROUP BY ALL
)
