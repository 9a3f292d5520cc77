-- Uses: fetched_records
SELECT
    respuesta_id, posicion, whole['pedido_id'] AS pedido_id,
    CAST(if(json_exists(record, 'descuento'), amount['descuento'], 0) AS DECIMAL(10, 2)) AS descuento,
    CAST(if(json_exists(record, 'costo_envio'), amount['costo_envio'], 0) AS DECIMAL(10, 2)) AS costo_envio,
    amount['total'] AS total,
    2 - json_exists(record, 'descuento')::INTEGER - json_exists(record, 'costo_envio')::INTEGER AS n_defaulted
FROM fetched_records
WHERE recurso = 'pedidos'
