WITH links (table_name, column_name, ids, known) AS (
    SELECT 'pedido', 'id_pedido', list(id_pedido), (SELECT list(id_pedido) FROM item_pedido) FROM pedido
    UNION ALL SELECT 'pedido', 'id_parceiro', list(id_parceiro), (SELECT list(id_parceiro) FROM parceiro) FROM pedido
    UNION ALL SELECT 'pedido', 'id_cliente', list(id_cliente), (SELECT list(id_cliente) FROM cliente) FROM pedido
    UNION ALL SELECT 'pedido', 'id_filial', list(id_filial), (SELECT list(id_filial) FROM filial) FROM pedido
    UNION ALL SELECT 'item_pedido', 'id_pedido', list(id_pedido), (SELECT list(id_pedido) FROM pedido) FROM item_pedido
    UNION ALL SELECT 'item_pedido', 'id_produto', list(id_produto), (SELECT list(id_produto) FROM produto)
              FROM item_pedido
    UNION ALL SELECT 'produto', 'id_subcategoria', list(id_subcategoria),
                     (SELECT list(id_subcategoria) FROM subcategoria)
              FROM produto
    UNION ALL SELECT 'subcategoria', 'id_categoria', list(id_categoria), (SELECT list(id_categoria) FROM categoria)
              FROM subcategoria
    UNION ALL SELECT 'filial', 'id_cidade', list(id_cidade), (SELECT list(id_cidade) FROM cidade) FROM filial
    UNION ALL SELECT 'cidade', 'id_estado', list(id_estado), (SELECT list(id_estado) FROM estado) FROM cidade
),
orphans AS (
    SELECT table_name, column_name, count(id) AS n_orphan_rows, count(DISTINCT id) AS n_orphan_ids
    FROM (SELECT table_name, column_name, unnest(ids) AS id FROM links)
    ANTI JOIN (SELECT table_name, column_name, unnest(known) AS id FROM links) USING (table_name, column_name, id)
    GROUP BY ALL
)
SELECT table_name, column_name, coalesce(len(ids), 0) AS n_rows, coalesce(len(ids) - list_count(ids), 0) AS n_null,
       coalesce(n_orphan_rows, 0) AS n_orphan_rows, coalesce(n_orphan_ids, 0) AS n_orphan_ids
FROM links LEFT JOIN orphans USING (table_name, column_name)
