-- uses: parsed_orders, parsed_items, product_categories
WITH pairs AS (SELECT * FROM parsed_orders JOIN parsed_items USING (id_pedido)),
repeated_matches AS (
    SELECT *
    FROM pairs
    WHERE line_total = vr_total_pago AND (SELECT count(*) FROM pedido WHERE id_pedido = pairs.id_pedido) > 1
    QUALIFY count(DISTINCT line_total) OVER (PARTITION BY id_pedido)
         >= count(DISTINCT id_produto) OVER (PARTITION BY id_pedido)
),
places AS (
    SELECT id_filial, id_cidade, id_estado FROM filial JOIN cidade USING (id_cidade) JOIN estado USING (id_estado)
),
grouped AS (
    SELECT id_pedido, id_parceiro, id_cliente, id_filial, id_cidade, id_estado, id_produto,
           id_categoria AS categoria, id_subcategoria AS subcategoria, CAST(dt_pedido AS DATE) AS "partition",
           list(MAP {'id_produto': id_produto::VARCHAR, 'qtd': quantity_text, 'vr_unitario': price_text}
                ORDER BY quantity_text NULLS FIRST, price_text NULLS FIRST) AS order_partner_items,
           vr_total_pago
    FROM (FROM pairs UNION ALL FROM repeated_matches)
    JOIN product_categories USING (id_produto)
    JOIN categoria USING (id_categoria)
    JOIN places USING (id_filial)
    GROUP BY ALL
)
SELECT format('{}{}{}', id_pedido, id_produto, id_parceiro) AS order_unique_id, * EXCLUDE (vr_total_pago),
       CAST(round(vr_total_pago) AS DOUBLE) AS order_partner_value
FROM grouped
