-- uses: sold_lines
SELECT id_pedido, id_parceiro, CAST(round(sum(line_commission), 2) AS DECIMAL(18, 2)) AS order_commission, "partition"
FROM sold_lines
GROUP BY ALL
