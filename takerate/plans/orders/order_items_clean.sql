-- uses: parsed_items
SELECT DISTINCT id_pedido, id_produto, quantidade, vr_unitario, line_total
FROM parsed_items
WHERE id_pedido IS NOT NULL AND id_produto IS NOT NULL AND line_total IS NOT NULL
