SELECT
    pedido_id,
    count(detalle_id) AS n_lines,
    CAST(coalesce(sum(d.subtotal), 0) AS DECIMAL(20, 2)) AS lines_subtotal,
    CAST(o.subtotal - lines_subtotal AS DECIMAL(20, 2)) AS subtotal_gap,
    CAST(total - (o.subtotal - descuento + costo_envio) AS DECIMAL(20, 2)) AS total_gap
FROM pedidos o LEFT JOIN detalle_pedido d USING (pedido_id)
GROUP BY pedido_id, o.subtotal, descuento, costo_envio, total
HAVING n_lines = 0 OR subtotal_gap <> 0 OR total_gap <> 0
