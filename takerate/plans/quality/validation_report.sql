-- uses: source_cells
WITH declared AS (
    SELECT table_name, unnest(column_names) AS column_name, check_name
    FROM (VALUES
        ('pedido', 'null', ['id_pedido', 'dt_pedido', 'id_parceiro', 'id_cliente', 'id_filial', 'vr_total_pago']),
        ('item_pedido', 'null', ['id_pedido', 'id_produto', 'quantidade', 'vr_unitario']),
        ('produto', 'null', ['id_produto', 'ds_produto', 'id_subcategoria']),
        ('produto', 'unique', ['id_produto']),
        ('subcategoria', 'null', ['id_subcategoria', 'ds_subcategoria', 'id_categoria']),
        ('subcategoria', 'unique', ['id_subcategoria']),
        ('categoria', 'null', ['id_categoria', 'perc_parceiro']),
        ('categoria', 'unique', ['id_categoria']),
        ('filial', 'null', ['id_filial', 'ds_filial', 'id_cidade']),
        ('filial', 'unique', ['id_filial', 'ds_filial']),
        ('cidade', 'null', ['id_cidade', 'id_estado']),
        ('cliente', 'null', ['id_cliente', 'nm_cliente']),
        ('cliente', 'unique', ['id_cliente']),
        ('parceiro', 'null', ['id_parceiro', 'nm_parceiro']),
        ('parceiro', 'unique', ['id_parceiro', 'nm_parceiro'])
    ) AS checks (table_name, check_name, column_names)
),
counted AS (SELECT table_name, column_name, value, count(*) AS n FROM source_cells GROUP BY ALL)
SELECT *, bad_rows = 0 AS passed
FROM (
    SELECT table_name, column_name, check_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows,
           CAST(coalesce(sum(n) FILTER (
               CASE check_name WHEN 'unique' THEN n > 1 ELSE value IS NULL OR lower(trim(value, ' ')) = 'nan' END
           ), 0) AS BIGINT) AS bad_rows
    FROM declared LEFT JOIN counted USING (table_name, column_name)
    GROUP BY ALL
)
