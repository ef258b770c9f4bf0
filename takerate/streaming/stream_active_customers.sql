-- uses: request_windows, gold_customers
SELECT window_start, count(DISTINCT r.id_cliente) AS n_active, count(DISTINCT g.id_cliente) AS n_gold
FROM request_windows r LEFT JOIN gold_customers g ON g.id_cliente = r.id_cliente
WHERE age < 15 AND r.id_cliente IS NOT NULL
GROUP BY window_start
