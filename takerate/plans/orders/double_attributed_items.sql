-- uses: item_attribution
SELECT id_pedido, id_produto, quantidade, vr_unitario, count(*) AS n_partners,
       CAST((count(*) - 1) * CAST(max(line_total) AS DECIMAL(28, 2)) AS DECIMAL(18, 2)) AS excess_value
FROM item_attribution
GROUP BY ALL
HAVING count(*) > 1
