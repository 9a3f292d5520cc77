SELECT
    detalle_id, pedido_id, subtotal,
    CAST(round(cantidad * precio_unitario::DECIMAL(20, 2) * (100 - descuento_porcentaje) * 0.01, 2) AS DECIMAL(30, 2))
        AS expected,
    CAST(subtotal - expected AS DECIMAL(30, 2)) AS gap,
    nullif(min(detalle_id) OVER same_content, detalle_id) AS repeat_of
FROM detalle_pedido
WINDOW same_content AS (PARTITION BY pedido_id, producto_id, cantidad, precio_unitario, descuento_porcentaje, subtotal)
QUALIFY gap <> 0 OR repeat_of IS NOT NULL
