WITH judged_orders AS (
    SELECT pedido_id, usuario_id IN (SELECT usuario_id FROM usuarios_lote) AS is_kept FROM pedidos_lote
), judged_lines AS (
    SELECT pedido_id IN (SELECT pedido_id FROM judged_orders WHERE is_kept)
        AND producto_id IN (SELECT producto_id FROM productos_lote) AS is_kept
    FROM detalle_lote
)
SELECT *, batch_rows - n_kept AS n_discarded FROM (
    SELECT 'pedidos' AS tabla, count(*) AS batch_rows, count(*) FILTER (is_kept) AS n_kept FROM judged_orders
    UNION ALL SELECT 'detalle_pedido', count(*), count(*) FILTER (is_kept) FROM judged_lines
)
