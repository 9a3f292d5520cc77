-- Uses: warehouse_outcomes, validate_batch, keys_after_load
WITH links(tabla, seq, columna, parent, id) AS (
    SELECT 'productos', seq, 'categoria_id', 'categorias', categoria_id FROM productos_lote
    UNION ALL SELECT 'pedidos', seq, 'usuario_id', 'usuarios', usuario_id FROM pedidos_lote
    UNION ALL SELECT 'detalle_pedido', seq, 'pedido_id', 'pedidos', pedido_id FROM detalle_lote
    UNION ALL SELECT 'detalle_pedido', seq, 'producto_id', 'productos', producto_id FROM detalle_lote
), faults AS (
    FROM validate_batch
    UNION ALL
    SELECT tabla, seq, columna, 'orphan' FROM links
    WHERE NOT EXISTS (FROM keys_after_load k WHERE k.tabla = parent AND k.id = links.id)
), rejected AS (
    SELECT faults.*, count(*) OVER (PARTITION BY tabla, seq) AS n_faults
    FROM faults JOIN warehouse_outcomes USING (tabla, seq)
    WHERE outcome IN ('invalid', 'orphan')
)
SELECT
    tabla, columna, violation AS rule,
    count(*) AS n_rows, count(*) FILTER (n_faults = 1) AS n_only_reason, min(seq) AS first_seq
FROM rejected
GROUP BY ALL
