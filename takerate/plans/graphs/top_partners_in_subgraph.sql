-- uses: orders_clean
WITH RECURSIVE named AS (FROM parceiro WHERE nm_parceiro <> ''),
moves AS (
    SELECT DISTINCT id_parceiro AS dst,
           lag(id_parceiro) OVER (PARTITION BY id_cliente ORDER BY dt_pedido, id_pedido, id_parceiro) AS src
    FROM orders_clean
),
shares AS (
    SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS share
    FROM moves
    WHERE src <> dst AND src IN (SELECT id_parceiro FROM named) AND dst IN (SELECT id_parceiro FROM named)
    UNION ALL SELECT id_parceiro, id_parceiro, 0 FROM named
),
scores (iteration, id_parceiro, score) AS (
    SELECT 0, id_parceiro, CAST(1 AS DOUBLE) FROM named
    UNION ALL
    SELECT iteration + 1, dst, 0.15 + 0.85 * sum(score * share)
    FROM scores JOIN shares ON src = id_parceiro
    WHERE iteration < 200
    GROUP BY ALL
)
SELECT id_parceiro, nm_parceiro, score
FROM scores JOIN named USING (id_parceiro)
WHERE iteration = 200
ORDER BY round(score, 9) DESC, id_parceiro
LIMIT 5
