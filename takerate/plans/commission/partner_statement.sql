-- uses: order_commission_documented
SELECT *, CAST(floor(greatest(running_commission, 0)) AS BIGINT) // 10000 * 100 AS bonus_so_far
FROM (
    SELECT id_parceiro, id_pedido, nm_parceiro, strftime("partition", '%Y-%m') AS month, "partition",
           row_number() OVER lines AS line_number, order_commission,
           CAST(sum(order_commission) OVER lines AS DECIMAL(18, 2)) AS running_commission
    FROM order_commission_documented LEFT JOIN parceiro USING (id_parceiro)
    WINDOW lines AS (PARTITION BY id_parceiro, strftime("partition", '%Y-%m') ORDER BY "partition", id_pedido)
)
