SELECT DISTINCT id_pedido, id_produto FROM item_pedido WHERE id_pedido IS NOT NULL AND id_produto IS NOT NULL
