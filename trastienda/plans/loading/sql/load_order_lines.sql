-- Uses: typed_lines, inserted_orders
WITH flagged AS (
    SELECT
        *,
        (pedido_id IN (SELECT pedido_id FROM pedidos UNION SELECT pedido_id FROM inserted_orders)) IS TRUE AS has_order,
        (producto_id IN (SELECT producto_id FROM productos)) IS TRUE AS has_product,
        detalle_id IN (SELECT detalle_id FROM detalle_pedido) AS is_stored
    FROM typed_lines
)
SELECT seq, detalle_id, has_order, has_product, CASE
    WHEN NOT (has_order AND has_product) THEN 'orphan'
    WHEN NOT is_valid THEN 'invalid'
    WHEN is_stored OR seq > min(seq) OVER (PARTITION BY detalle_id, has_order, has_product, is_valid) THEN 'duplicate'
    ELSE 'inserted'
END AS outcome
FROM flagged
