WITH cut AS (
    SELECT *, [regexp_replace(trim(field, ' '), '^"(.*)"$', '\1', 's') FOR field IN string_split(ds_linha, '|')] AS f
    FROM pedido_remessa
),
judged AS (
    SELECT *,
           CASE WHEN coalesce(trim(ds_linha, ' '), '') = '' THEN 'blank'
                WHEN ds_linha = 'id_pedido|dt_pedido|id_parceiro|id_cliente|id_filial|vr_total_pago' THEN 'header'
                WHEN regexp_full_match(
                         array_to_string(f, '|'),
                         '\d{1,18}\| *(19|20)\d\d-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *'
                         || '(\|\d{1,18}){3}\| *-?\d{1,9}(\.\d{1,2})? *')
                     AND TRY_CAST(trim(f[2], ' ') AS TIMESTAMP) IS NOT NULL THEN 'ok'
                ELSE 'rejected' END AS status
    FROM cut
)
SELECT id_linha, nr_remessa, status, TRY_CAST(ok[1] AS BIGINT) AS id_pedido,
       TRY_CAST(trim(ok[2], ' ') AS TIMESTAMP) AS dt_pedido, TRY_CAST(ok[3] AS BIGINT) AS id_parceiro,
       TRY_CAST(ok[4] AS BIGINT) AS id_cliente, TRY_CAST(ok[5] AS BIGINT) AS id_filial,
       TRY_CAST(trim(ok[6], ' ') AS DECIMAL(18, 2)) AS vr_total_pago
FROM (SELECT *, CASE WHEN status = 'ok' THEN f END AS ok FROM judged)
