SELECT 1 AS turn, 'categorias' AS tabla, count(*) AS n_stored FROM categorias
UNION ALL SELECT 2, 'productos', count(*) FROM productos
UNION ALL SELECT 3, 'usuarios', count(*) FROM usuarios
UNION ALL SELECT 4, 'pedidos', count(*) FROM pedidos
UNION ALL SELECT 5, 'detalle_pedido', count(*) FROM detalle_pedido
