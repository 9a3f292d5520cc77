-- The outcome of every batch row when all five tables are loaded in one run.
-- Uses: load_catalog, two_key_outcomes, typed_orders, typed_lines
WITH parents AS (
    FROM load_catalog UNION ALL FROM two_key_outcomes WHERE tabla = 'usuarios'
), known_users AS (
    SELECT usuario_id FROM usuarios UNION SELECT id FROM parents WHERE tabla = 'usuarios' AND outcome = 'inserted'
), known_products AS (
    SELECT producto_id FROM productos UNION SELECT id FROM parents WHERE tabla = 'productos' AND outcome = 'inserted'
), order_outcomes AS (
    SELECT 'pedidos' AS tabla, seq, pedido_id AS id, CASE
        WHEN has_parents IS NOT TRUE THEN 'orphan'
        WHEN NOT is_valid THEN 'invalid'
        WHEN pedido_id IN (SELECT pedido_id FROM pedidos) THEN 'duplicate'
        WHEN seq > min(seq) OVER (PARTITION BY pedido_id, has_parents, is_valid) THEN 'duplicate'
        ELSE 'inserted'
    END AS outcome
    FROM (SELECT *, usuario_id IN (FROM known_users) AS has_parents FROM typed_orders)
), known_orders AS (
    SELECT pedido_id FROM pedidos UNION SELECT id FROM order_outcomes WHERE outcome = 'inserted'
), line_outcomes AS (
    SELECT 'detalle_pedido' AS tabla, seq, detalle_id AS id, CASE
        WHEN has_parents IS NOT TRUE THEN 'orphan'
        WHEN NOT is_valid THEN 'invalid'
        WHEN detalle_id IN (SELECT detalle_id FROM detalle_pedido) THEN 'duplicate'
        WHEN seq > min(seq) OVER (PARTITION BY detalle_id, has_parents, is_valid) THEN 'duplicate'
        ELSE 'inserted'
    END AS outcome
    FROM (
        SELECT *, pedido_id IN (FROM known_orders) AND producto_id IN (FROM known_products) AS has_parents
        FROM typed_lines
    )
)
FROM parents UNION ALL FROM order_outcomes UNION ALL FROM line_outcomes
