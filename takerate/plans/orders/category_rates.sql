SELECT id_categoria, CAST(CASE WHEN amount BETWEEN 0 AND 100 THEN amount ELSE 0 END AS DECIMAL(5, 2)) AS rate
FROM (
    SELECT id_categoria,
           CASE WHEN regexp_full_match(trim(perc_parceiro, ' '), '-?\d{1,9}(\.\d{1,2})?')
                THEN TRY_CAST(trim(perc_parceiro, ' ') AS DECIMAL(18, 2)) END AS amount
    FROM categoria
)
