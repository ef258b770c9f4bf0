-- uses: orders_typed
SELECT id_pedido, id_parceiro, dt_pedido, id_cliente, id_filial, vr_total_pago,
       CAST(dt_pedido AS DATE) AS "partition"
FROM orders_typed
QUALIFY row_number() OVER (
    PARTITION BY id_pedido, id_parceiro
    ORDER BY dt_pedido DESC, vr_total_pago DESC, id_cliente DESC, id_filial DESC) = 1
