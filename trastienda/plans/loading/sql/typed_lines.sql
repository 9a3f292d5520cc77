-- Uses: checked_rows
SELECT
    seq, cells['detalle_id']::BIGINT AS detalle_id, cells['pedido_id']::BIGINT AS pedido_id,
    cells['producto_id']::BIGINT AS producto_id, cells['cantidad']::INTEGER AS cantidad,
    cells['precio_unitario']::DECIMAL(10, 2) AS precio_unitario,
    cells['descuento_porcentaje']::DECIMAL(5, 2) AS descuento_porcentaje,
    cells['subtotal']::DECIMAL(10, 2) AS subtotal, is_valid
FROM checked_rows
WHERE tabla = 'detalle_pedido'
