SELECT table_name, key_value, count(*) AS n_rows, count(DISTINCT whole_row) AS n_variants
FROM (
    SELECT 'pedido' AS table_name, concat(id_pedido, '|', id_parceiro) AS key_value, to_json(t) AS whole_row
    FROM pedido t
    UNION ALL SELECT 'item_pedido', concat(id_pedido, '|', id_produto), to_json(t) FROM item_pedido t
    UNION ALL SELECT 'cliente', concat(id_cliente, ''), to_json(t) FROM cliente t
    UNION ALL SELECT 'cidade', concat(id_cidade, ''), to_json(t) FROM cidade t
    UNION ALL SELECT 'estado', concat(id_estado, ''), to_json(t) FROM estado t
    UNION ALL SELECT 'parceiro', concat(nm_parceiro, ''), to_json(t) FROM parceiro t
    UNION ALL SELECT 'filial', concat(ds_filial, ''), to_json(t) FROM filial t
)
GROUP BY ALL
HAVING count(*) > 1
