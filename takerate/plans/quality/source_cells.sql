-- One row per field of the ten source files, with the raw partition that its row is stored in.
SELECT table_name, nullif(partition_value, '') AS partition_value, column_name,
       nullif(json_extract_string(fields, column_name), '') AS value
FROM (
    SELECT *, unnest(json_keys(fields)) AS column_name
    FROM (
        SELECT 'pedido' AS table_name, to_json(t) AS fields,
               CASE WHEN regexp_full_match(
                        trim(dt_pedido, ' '), '(19|20)\d\d-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                    THEN TRY_CAST(left(trim(dt_pedido, ' '), 10) AS DATE)::VARCHAR END AS partition_value
        FROM pedido t
        UNION ALL SELECT 'item_pedido', to_json(t), NULL FROM item_pedido t
        UNION ALL SELECT 'produto', to_json(t), NULL FROM produto t
        UNION ALL SELECT 'subcategoria', to_json(t), id_categoria::VARCHAR FROM subcategoria t
        UNION ALL SELECT 'categoria', to_json(t), NULL FROM categoria t
        UNION ALL SELECT 'filial', to_json(t), NULL FROM filial t
        UNION ALL SELECT 'cidade', to_json(t), id_estado::VARCHAR FROM cidade t
        UNION ALL SELECT 'estado', to_json(t), NULL FROM estado t
        UNION ALL SELECT 'cliente', to_json(t), flag_ouro FROM cliente t
        UNION ALL SELECT 'parceiro', to_json(t), NULL FROM parceiro t
    )
)
