-- uses: sold_lines
SELECT CASE grouping(month, id_categoria, id_subcategoria)
           WHEN 0 THEN 'subcategory' WHEN 1 THEN 'category' WHEN 3 THEN 'month' ELSE 'total' END AS level,
       month, id_categoria, id_subcategoria, count(*) AS n_lines,
       CAST(sum(line_total) AS DECIMAL(18, 2)) AS revenue,
       CAST(sum(line_commission) AS DECIMAL(20, 4)) AS commission,
       sum(line_commission) / nullif(sum(line_total), 0) AS effective_rate
FROM (SELECT *, strftime("partition", '%Y-%m') AS month FROM sold_lines)
GROUP BY ROLLUP (month, id_categoria, id_subcategoria)
HAVING count(*) > 0
