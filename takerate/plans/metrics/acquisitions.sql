-- uses: orders_clean, gold_customers
SELECT *, id_cliente IN (FROM gold_customers) AS is_gold,
       max("partition") OVER (PARTITION BY id_parceiro, id_cliente) > "partition" AS returned
FROM orders_clean
QUALIFY row_number() OVER (PARTITION BY id_parceiro, id_cliente ORDER BY dt_pedido, id_pedido) = 1
