-- Uses: fetched_records, ingest_user_pages
SELECT
    respuesta_id, posicion, whole['pedido_id'] AS pedido_id, whole['usuario_id'] AS usuario_id,
    dates['fecha_pedido'] AS fecha_pedido, record ->> 'estado' AS estado, amount['subtotal'] AS subtotal,
    amount['descuento'] AS descuento, amount['costo_envio'] AS costo_envio, amount['total'] AS total,
    whole['direccion_envio_id'] AS direccion_envio_id, whole['sucursal_id'] AS sucursal_id,
    whole['cupon_id'] AS cupon_id, record ->> 'notas' AS notas
FROM fetched_records
WHERE recurso = 'pedidos' AND clave IN (SELECT usuario_id::VARCHAR FROM ingest_user_pages)
