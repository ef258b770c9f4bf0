-- uses: sold_lines
SELECT id_pedido, id_parceiro, concat(id_pedido, '|', id_parceiro) AS order_unique_id,
       id_cliente, id_filial, id_cidade, id_estado, "partition",
       list(MAP {'id_produto': id_produto::VARCHAR, 'qtd': quantidade::VARCHAR, 'vr_unitario': vr_unitario::VARCHAR}
            ORDER BY id_produto, quantidade, vr_unitario) AS order_partner_items,
       vr_total_pago AS order_partner_value
FROM sold_lines
GROUP BY ALL
