-- uses: order_items_clean, item_attribution, unattributed_orders
WITH lone AS (SELECT * FROM unattributed_orders QUALIFY count(*) OVER (PARTITION BY id_pedido) = 1),
leftover AS (
    SELECT * FROM order_items_clean ANTI JOIN item_attribution USING (id_pedido, id_produto, quantidade, vr_unitario)
)
SELECT id_pedido, id_produto, quantidade, vr_unitario, id_parceiro, line_total
FROM lone JOIN leftover USING (id_pedido)
WHERE reason = 'no_match'
QUALIFY sum(line_total) OVER (PARTITION BY id_pedido) = vr_total_pago
