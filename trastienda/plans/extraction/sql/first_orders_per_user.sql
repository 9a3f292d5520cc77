WITH first_versions AS (
    FROM pedidos_lote
    WHERE usuario_id IS NOT NULL AND pedido_id IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY usuario_id, pedido_id)
)
SELECT
    usuario_id, CAST(row_number() OVER (PARTITION BY usuario_id ORDER BY seq) AS INTEGER) AS posicion,
    seq, pedido_id, fecha_pedido, estado, total
FROM first_versions
QUALIFY posicion <= 2
