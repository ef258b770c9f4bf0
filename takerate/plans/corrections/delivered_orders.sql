-- uses: delivery_file_parse
SELECT id_pedido, id_parceiro, dt_pedido, id_cliente, id_filial, vr_total_pago,
       CAST(dt_pedido AS DATE) AS "partition", nr_remessa
FROM delivery_file_parse
WHERE status = 'ok'
QUALIFY row_number() OVER (
    PARTITION BY nr_remessa, id_pedido, id_parceiro
    ORDER BY dt_pedido DESC, vr_total_pago DESC, id_cliente DESC, id_filial DESC) = 1
