SELECT
    categoria_id, proveedor_id,
    CAST(sum(cantidad) AS BIGINT) AS unidades,
    CAST(sum(d.subtotal) AS DECIMAL(20, 2)) AS ingresos,
    CAST(sum(cantidad * costo::DECIMAL(20, 2)) AS DECIMAL(30, 2)) AS costo_total,
    CAST(ingresos - costo_total AS DECIMAL(30, 2)) AS margen,
    if(ingresos > 0, margen / ingresos, NULL) AS margin_rate,
    count(*) FILTER (d.subtotal < cantidad * costo::DECIMAL(20, 2)) AS loss_lines
FROM detalle_pedido d JOIN pedidos USING (pedido_id) JOIN productos USING (producto_id)
WHERE estado = 'Entregado'
GROUP BY categoria_id, proveedor_id
