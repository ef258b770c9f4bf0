-- uses: orders_typed, delivery_file_parse
WITH new_rows AS (
    SELECT id_pedido, dt_pedido, id_parceiro, id_cliente, id_filial, vr_total_pago
    FROM delivery_file_parse
    WHERE status = 'ok'
    QUALIFY nr_remessa = max(nr_remessa) OVER (PARTITION BY CAST(dt_pedido AS DATE))
),
old_rows AS (FROM orders_typed WHERE CAST(dt_pedido AS DATE) IN (SELECT CAST(dt_pedido AS DATE) FROM new_rows))
SELECT * EXCLUDE (fate), count(*) FILTER (fate = 'kept') AS n_kept, count(*) FILTER (fate = 'removed') AS n_removed,
       count(*) FILTER (fate = 'added') AS n_added
FROM (
    SELECT *, 'kept' AS fate FROM (FROM old_rows INTERSECT ALL FROM new_rows)
    UNION ALL SELECT *, 'removed' FROM (FROM old_rows EXCEPT ALL FROM new_rows)
    UNION ALL SELECT *, 'added' FROM (FROM new_rows EXCEPT ALL FROM old_rows)
)
GROUP BY ALL
