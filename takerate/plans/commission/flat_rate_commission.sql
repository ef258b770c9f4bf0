-- uses: flat_rate_orders
SELECT id_pedido, order_partner_value * 6 * 0.01 AS order_commission, id_parceiro, "partition" FROM flat_rate_orders
