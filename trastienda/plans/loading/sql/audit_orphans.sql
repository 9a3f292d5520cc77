WITH children(scope, edge, id) AS (
    SELECT 'stored', 'pedidos.usuario_id', usuario_id FROM pedidos
    UNION ALL SELECT 'stored', 'detalle_pedido.pedido_id', pedido_id FROM detalle_pedido
    UNION ALL SELECT 'stored', 'detalle_pedido.producto_id', producto_id FROM detalle_pedido
    UNION ALL SELECT 'stored', 'productos.categoria_id', categoria_id FROM productos
    UNION ALL SELECT 'batch', 'pedidos.usuario_id', usuario_id FROM pedidos_lote
    UNION ALL SELECT 'batch', 'detalle_pedido.pedido_id', pedido_id FROM detalle_lote
    UNION ALL SELECT 'batch', 'detalle_pedido.producto_id', producto_id FROM detalle_lote
    UNION ALL SELECT 'batch', 'productos.categoria_id', categoria_id FROM productos_lote
), parents(scope, edge, id) AS (
    SELECT 'stored', 'pedidos.usuario_id', usuario_id FROM usuarios
    UNION ALL SELECT 'stored', 'detalle_pedido.pedido_id', pedido_id FROM pedidos
    UNION ALL SELECT 'stored', 'detalle_pedido.producto_id', producto_id FROM productos
    UNION ALL SELECT 'stored', 'productos.categoria_id', categoria_id FROM categorias
    UNION ALL SELECT 'batch', 'pedidos.usuario_id', usuario_id FROM usuarios_lote
    UNION ALL SELECT 'batch', 'detalle_pedido.pedido_id', pedido_id FROM pedidos_lote
    UNION ALL SELECT 'batch', 'detalle_pedido.producto_id', producto_id FROM productos_lote
    UNION ALL SELECT 'batch', 'productos.categoria_id', categoria_id FROM categorias_lote
), judged AS (
    SELECT *, NOT EXISTS (
        FROM parents p WHERE p.edge = c.edge AND p.id = c.id AND p.scope IN ('stored', c.scope)
    ) AS is_orphan
    FROM children c
), edges AS (
    FROM unnest(['stored', 'batch']) a(scope), unnest([
        'pedidos.usuario_id', 'detalle_pedido.pedido_id', 'detalle_pedido.producto_id', 'productos.categoria_id'
    ]) b(edge)
)
SELECT
    scope, edge,
    count(is_orphan) AS n_rows,
    count(*) FILTER (is_orphan) AS n_orphans,
    count(DISTINCT id) FILTER (is_orphan) AS missing_keys,
    n_orphans = 0 AS ok
FROM edges LEFT JOIN judged USING (scope, edge)
GROUP BY scope, edge
