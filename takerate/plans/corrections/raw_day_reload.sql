WITH sent AS (
    SELECT nr_remessa,
           [regexp_replace(trim(field, ' '), '^"(.*)"$', '\1', 's') FOR field IN string_split(ds_linha, '|')] AS f
    FROM pedido_remessa
    WHERE len(f) = 6 AND ds_linha <> 'id_pedido|dt_pedido|id_parceiro|id_cliente|id_filial|vr_total_pago'
    UNION ALL
    SELECT NULL, [id_pedido::VARCHAR, dt_pedido, id_parceiro::VARCHAR, id_cliente::VARCHAR, id_filial::VARCHAR,
                  vr_total_pago]
    FROM pedido
),
dated AS (
    SELECT *,
           CASE WHEN regexp_full_match(trim(f[2], ' '), '(19|20)\d\d-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                THEN CAST(TRY_CAST(trim(f[2], ' ') AS TIMESTAMP) AS DATE) END AS day
    FROM sent
)
SELECT nullif(f[1], '') AS id_pedido, nullif(f[2], '') AS dt_pedido, nullif(f[3], '') AS id_parceiro,
       nullif(f[4], '') AS id_cliente, nullif(f[5], '') AS id_filial, nullif(f[6], '') AS vr_total_pago,
       day AS "partition"
FROM dated
WHERE day IS NOT NULL OR nr_remessa IS NULL
QUALIFY nr_remessa IS NOT DISTINCT FROM max(nr_remessa) OVER (PARTITION BY day)
