-- uses: orders_clean
SELECT id_parceiro, nm_parceiro, last_sale,
       CAST((SELECT max("partition") FROM orders_clean) - last_sale AS INTEGER) AS days_inactive
FROM parceiro
LEFT JOIN (SELECT id_parceiro, max("partition") AS last_sale FROM orders_clean GROUP BY 1) USING (id_parceiro)
WHERE last_sale IS NULL OR last_sale < (SELECT max("partition") - INTERVAL 3 MONTH FROM orders_clean)
