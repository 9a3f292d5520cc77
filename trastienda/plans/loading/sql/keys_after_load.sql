-- Uses: warehouse_outcomes
SELECT tabla, id FROM warehouse_outcomes WHERE outcome = 'inserted'
UNION ALL SELECT 'categorias', categoria_id FROM categorias
UNION ALL SELECT 'productos', producto_id FROM productos
UNION ALL SELECT 'usuarios', usuario_id FROM usuarios
UNION ALL SELECT 'pedidos', pedido_id FROM pedidos
UNION ALL SELECT 'detalle_pedido', detalle_id FROM detalle_pedido
