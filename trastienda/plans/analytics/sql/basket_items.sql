SELECT DISTINCT pedido_id, producto_id FROM detalle_pedido JOIN pedidos USING (pedido_id) WHERE estado = 'Entregado'
