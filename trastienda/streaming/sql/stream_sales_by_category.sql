-- Uses: typed_orders, typed_lines
SELECT
    CAST(date_trunc('month', fecha_pedido) AS DATE) AS mes, c.nombre AS categoria,
    count(DISTINCT pedido_id) AS num_pedidos,
    CAST(sum(cantidad) AS BIGINT) AS unidades_vendidas,
    CAST(sum(d.subtotal) AS DECIMAL(20, 2)) AS ingresos
FROM (FROM typed_lines WHERE is_valid QUALIFY seq = min(seq) OVER (PARTITION BY detalle_id)) d
JOIN (FROM typed_orders WHERE is_valid QUALIFY seq = min(seq) OVER (PARTITION BY pedido_id)) USING (pedido_id)
JOIN productos USING (producto_id)
JOIN categorias c USING (categoria_id)
WHERE estado = 'Entregado'
GROUP BY ALL
