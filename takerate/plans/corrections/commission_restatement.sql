-- uses: order_partition_reload, order_items_clean, product_categories, category_rates, monthly_commission_documented
WITH corrected AS (
    FROM order_partition_reload
    QUALIFY row_number() OVER (
        PARTITION BY id_pedido, id_parceiro
        ORDER BY dt_pedido DESC, vr_total_pago DESC, id_cliente DESC, id_filial DESC) = 1
),
attributed AS (
    FROM (SELECT *, count(*) OVER (PARTITION BY id_pedido) AS n_partners FROM corrected)
    JOIN order_items_clean USING (id_pedido)
    WHERE n_partners = 1 OR line_total = vr_total_pago
    QUALIFY n_partners = 1 OR count(DISTINCT line_total) OVER (PARTITION BY id_pedido)
                           >= count(DISTINCT id_produto) OVER (PARTITION BY id_pedido)
),
per_order AS (
    SELECT id_pedido, id_parceiro, strftime("partition", '%Y-%m') AS month,
           round(sum(round(CAST(line_total AS DECIMAL(28, 2)) * rate, 2) * 0.01), 2) AS commission
    FROM attributed JOIN product_categories USING (id_produto) JOIN category_rates USING (id_categoria)
    WHERE id_filial IN (SELECT id_filial FROM filial JOIN cidade USING (id_cidade) JOIN estado USING (id_estado))
    GROUP BY ALL
),
new_report AS (
    SELECT id_parceiro, month, CAST(sum(commission) AS DECIMAL(18, 2)) AS new_commission,
           CAST(floor(greatest(sum(commission), 0)) AS BIGINT) // 10000 * 100 AS new_bonus
    FROM per_order
    GROUP BY ALL
),
old_report AS (
    SELECT id_parceiro, commission_month_reference AS month, partner_commission_without_bonus AS old_commission,
           partner_bonus AS old_bonus
    FROM monthly_commission_documented
)
SELECT id_parceiro, month, old_commission, new_commission, old_bonus, new_bonus,
       CAST(coalesce(new_commission - new_bonus, 0) - coalesce(old_commission - old_bonus, 0)
            AS DECIMAL(18, 2)) AS payable_change
FROM old_report FULL JOIN new_report USING (id_parceiro, month)
WHERE old_commission IS DISTINCT FROM new_commission
