-- Uses: acceptable_orders, inserted_orders
SELECT * FROM (
    SELECT
        skipped.seq, pedido_id, kept.seq AS kept_seq,
        array_to_string(list_filter(
            [
                'usuario_id', 'fecha_pedido', 'estado', 'subtotal', 'descuento', 'costo_envio', 'total',
                'direccion_envio_id', 'sucursal_id', 'cupon_id', 'notas'
            ],
            lambda member: json_extract_string(to_json(skipped), member)
                IS DISTINCT FROM json_extract_string(to_json(kept), member)
        ), ',') AS changed_columns,
        kept.estado AS kept_estado, skipped.estado AS skipped_estado
    FROM acceptable_orders skipped JOIN (FROM pedidos UNION ALL BY NAME FROM inserted_orders) kept USING (pedido_id)
)
WHERE changed_columns <> ''
