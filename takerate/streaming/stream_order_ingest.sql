-- uses: orders_typed
SELECT DISTINCT *, CAST(dt_pedido AS DATE) AS "partition" FROM orders_typed
