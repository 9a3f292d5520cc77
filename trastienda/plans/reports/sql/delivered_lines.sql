-- The lines of delivered orders whose product and category exist.
SELECT
    d.*, o.usuario_id, o.fecha_pedido, CAST(date_trunc('month', o.fecha_pedido) AS DATE) AS mes,
    p.nombre AS producto, c.nombre AS categoria
FROM detalle_pedido d
JOIN pedidos o USING (pedido_id)
JOIN productos p USING (producto_id)
JOIN categorias c USING (categoria_id)
WHERE o.estado = 'Entregado'
