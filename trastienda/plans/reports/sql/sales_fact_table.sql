SELECT
    detalle_id, pedido_id, usuario_id, fecha_pedido, CAST(date_trunc('month', fecha_pedido) AS DATE) AS mes, estado,
    pais, ciudad, genero, producto_id, p.nombre AS producto, proveedor_id, c.nombre AS categoria, cantidad, d.subtotal
FROM detalle_pedido d
JOIN pedidos USING (pedido_id)
JOIN usuarios USING (usuario_id)
JOIN productos p USING (producto_id)
JOIN categorias c USING (categoria_id)
