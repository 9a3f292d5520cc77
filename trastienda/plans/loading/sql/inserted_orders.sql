-- Uses: acceptable_orders
FROM acceptable_orders ANTI JOIN pedidos USING (pedido_id)
QUALIFY seq = min(seq) OVER (PARTITION BY pedido_id)
