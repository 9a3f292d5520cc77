-- Uses: warehouse_outcomes, keys_after_load, typed_lines
WITH first_outcomes AS (
    SELECT tabla, id, arg_min(outcome, seq) AS outcome FROM warehouse_outcomes GROUP BY ALL
), lost AS (
    SELECT
        *,
        (pedido_id IN (SELECT id FROM keys_after_load WHERE tabla = 'pedidos')) IS TRUE AS has_order,
        pedido_id IN (SELECT id FROM first_outcomes WHERE tabla = 'pedidos' AND outcome = 'orphan') AS lacks_user
    FROM typed_lines
    WHERE is_valid AND detalle_id NOT IN (SELECT id FROM keys_after_load WHERE tabla = 'detalle_pedido')
    QUALIFY seq = min(seq) OVER (PARTITION BY detalle_id)
), traced AS (
    SELECT
        subtotal,
        CASE WHEN has_order THEN 'productos' WHEN lacks_user THEN 'usuarios' ELSE 'pedidos' END AS tabla,
        CASE WHEN has_order THEN producto_id WHEN lacks_user THEN usuario_id ELSE pedido_id END AS id
    FROM lost
    LEFT JOIN (SELECT pedido_id, arg_min_null(usuario_id, seq) AS usuario_id FROM pedidos_lote GROUP BY ALL)
        USING (pedido_id)
)
SELECT
    tabla, coalesce(outcome, 'absent') AS cause, count(*) AS n_lines, CAST(sum(subtotal) AS DECIMAL(20, 2)) AS ingresos
FROM traced LEFT JOIN first_outcomes USING (tabla, id)
GROUP BY ALL
