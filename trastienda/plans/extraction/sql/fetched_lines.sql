-- Uses: fetched_records
SELECT
    respuesta_id, posicion, clave, solicitado_en, whole['detalle_id'] AS detalle_id, whole['pedido_id'] AS pedido_id,
    whole['producto_id'] AS producto_id, TRY_CAST(whole['cantidad'] AS INTEGER) AS cantidad,
    amount['precio_unitario'] AS precio_unitario,
    TRY_CAST(amount['descuento_porcentaje'] AS DECIMAL(5, 2)) AS descuento_porcentaje, amount['subtotal'] AS subtotal
FROM fetched_records
WHERE recurso = 'detalle_pedido'
