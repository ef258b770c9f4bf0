-- uses: orders_clean, gold_customers
WITH states AS (
    SELECT id_filial, min(nullif(upper(trim(ds_estado, ' ')), '')) AS code
    FROM filial JOIN cidade USING (id_cidade) JOIN estado USING (id_estado)
    GROUP BY id_filial
),
labelled AS (
    SELECT *, coalesce(code, 'unknown') AS state, strftime("partition", '%Y-%m') AS month,
           CASE WHEN id_cliente IN (FROM gold_customers) THEN 'gold' ELSE 'regular' END AS tier
    FROM orders_clean LEFT JOIN states USING (id_filial)
)
SELECT state, month, tier, CAST(sum(vr_total_pago) AS DECIMAL(18, 2)) AS revenue,
       count(DISTINCT id_pedido) AS n_orders, count(DISTINCT id_cliente) AS n_customers
FROM labelled
GROUP BY CUBE (state, month, tier)
HAVING count(*) > 0
