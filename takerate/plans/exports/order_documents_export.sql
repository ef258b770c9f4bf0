-- uses: item_attribution
SELECT id_pedido,
       CAST(dense_rank() OVER (PARTITION BY id_pedido ORDER BY id_parceiro) AS INTEGER) AS partner_position,
       CAST(row_number() OVER (PARTITION BY id_pedido, id_parceiro ORDER BY id_produto, quantidade, vr_unitario)
            AS INTEGER) AS item_position,
       id_parceiro, vr_total_pago, id_produto, quantidade, vr_unitario
FROM item_attribution
