-- uses: sold_lines
WITH monthly AS (
    SELECT date_trunc('month', "partition") AS month_start, id_categoria, id_produto, sum(quantidade) AS q,
           CAST(sum(line_commission) * 10000 AS HUGEINT) AS c
    FROM sold_lines
    GROUP BY ALL
),
compared AS (
    SELECT *, CASE WHEN q > 0 AND q0 > 0 THEN sign(c0 * (q - q0)) * ((2 * abs(c0 * (q - q0)) + q0) // (2 * q0))
                   ELSE c - c0 END AS volume
    FROM monthly
    FULL JOIN (SELECT month_start + INTERVAL 1 MONTH AS month_start, id_categoria, id_produto, q AS q0, c AS c0
               FROM monthly) USING (month_start, id_categoria, id_produto)
),
summed AS (
    SELECT strftime(month_start, '%Y-%m') AS month, id_categoria, sum(c) AS commission, sum(c0) AS previous_commission,
           sum(volume) AS volume_effect, sum(c - c0 - volume) AS price_effect,
           sum(c) FILTER (c0 IS NULL) AS gained_effect, -sum(c0) FILTER (c IS NULL) AS lost_effect
    FROM compared
    WHERE month_start > (SELECT min(month_start) FROM monthly) AND month_start <= (SELECT max(month_start) FROM monthly)
    GROUP BY ALL
)
SELECT month, id_categoria,
       CAST(CAST(coalesce(COLUMNS('commission|effect'), 0) AS DECIMAL(20, 0)) * 0.0001 AS DECIMAL(20, 4))
FROM summed
