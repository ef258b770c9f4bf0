-- uses: orders_clean, delivered_orders
SELECT "partition", * EXCLUDE ("partition")
FROM (FROM orders_clean UNION ALL BY NAME FROM delivered_orders)
QUALIFY nr_remessa IS NOT DISTINCT FROM max(nr_remessa) OVER (PARTITION BY "partition")
