-- uses: sold_lines
SELECT id_parceiro, id_categoria, strftime("partition", '%Y-Q') || quarter("partition") AS quarter,
       CAST(sum(line_total) AS DECIMAL(18, 2)) AS revenue, count(*) OVER market AS n_sellers,
       sum(line_total) / sum(sum(line_total)) OVER market AS market_share,
       sum(line_total) / sum(quantidade) / (sum(sum(line_total)) OVER market / sum(sum(quantidade)) OVER market)
           AS price_index
FROM sold_lines
WHERE quantidade > 0 AND vr_unitario > 0
GROUP BY id_parceiro, id_categoria, quarter
WINDOW market AS (PARTITION BY id_categoria, quarter)
