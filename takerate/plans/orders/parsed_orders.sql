-- Every order row with its time and amount read, null where unreadable.
SELECT id_pedido,
       CASE WHEN regexp_full_match(
                trim(dt_pedido, ' '), '(19|20)\d\d-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            THEN TRY_CAST(trim(dt_pedido, ' ') AS TIMESTAMP) END AS dt_pedido,
       id_parceiro, id_cliente, id_filial,
       CASE WHEN regexp_full_match(trim(vr_total_pago, ' '), '-?\d{1,9}(\.\d{1,2})?')
            THEN TRY_CAST(trim(vr_total_pago, ' ') AS DECIMAL(18, 2)) END AS vr_total_pago
FROM pedido
