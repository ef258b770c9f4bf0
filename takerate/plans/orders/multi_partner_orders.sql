-- uses: orders_clean
SELECT id_pedido, count(*) AS n_partners, list(id_parceiro ORDER BY id_parceiro) AS partners,
       CAST(sum(vr_total_pago) AS DECIMAL(18, 2)) AS total_paid
FROM orders_clean
GROUP BY id_pedido
HAVING count(*) > 1
