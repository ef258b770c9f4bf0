-- Every order line with its numbers read, null where unreadable, beside their text.
SELECT *, CAST(CAST(quantidade AS DECIMAL(20, 0)) * vr_unitario AS DECIMAL(18, 2)) AS line_total
FROM (
    SELECT id_pedido, id_produto,
           nullif(i.quantidade, '') AS quantity_text,
           nullif(i.vr_unitario, '') AS price_text,
           CASE WHEN regexp_full_match(trim(i.quantidade, ' '), '-?\d{1,4}')
                THEN TRY_CAST(trim(i.quantidade, ' ') AS INTEGER) END AS quantidade,
           CASE WHEN regexp_full_match(trim(i.vr_unitario, ' '), '-?\d{1,9}(\.\d{1,2})?')
                THEN TRY_CAST(trim(i.vr_unitario, ' ') AS DECIMAL(18, 2)) END AS vr_unitario
    FROM item_pedido i
)
