-- Uses: checked_rows
SELECT
    seq, cells['pedido_id']::BIGINT AS pedido_id, cells['usuario_id']::BIGINT AS usuario_id,
    cells['fecha_pedido']::DATE AS fecha_pedido, cells['estado'] AS estado,
    cells['subtotal']::DECIMAL(10, 2) AS subtotal, cells['descuento']::DECIMAL(10, 2) AS descuento,
    cells['costo_envio']::DECIMAL(10, 2) AS costo_envio, cells['total']::DECIMAL(10, 2) AS total,
    cells['direccion_envio_id']::BIGINT AS direccion_envio_id, cells['sucursal_id']::BIGINT AS sucursal_id,
    cells['cupon_id']::BIGINT AS cupon_id, cells['notas'] AS notas, n_unreadable, is_valid
FROM checked_rows
WHERE tabla = 'pedidos'
