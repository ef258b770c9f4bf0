-- uses: orders_clean
SELECT id_pedido, id_parceiro, row_number() OVER ledger AS line_number, dt_pedido, vr_total_pago,
       CAST(sum(vr_total_pago) OVER ledger AS DECIMAL(18, 2)) AS balance
FROM orders_clean
WINDOW ledger AS (ORDER BY dt_pedido, id_pedido, id_parceiro)
