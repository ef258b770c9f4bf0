-- uses: flat_rate_orders
SELECT id_parceiro, "partition", CAST(cents * 0.01 AS DECIMAL(18, 2)) AS commission,
       CAST(floor(cents / 1000000) AS BIGINT) * 100 AS bonus
FROM (
    SELECT id_parceiro, "partition", CAST(6 * sum(CAST(order_partner_value AS BIGINT)) AS BIGINT) AS cents
    FROM flat_rate_orders
    GROUP BY ALL
)
