WITH sold AS (
    SELECT producto_id, d.subtotal, fecha_pedido
    FROM detalle_pedido d JOIN pedidos USING (pedido_id)
    WHERE estado = 'Entregado'
), catalogue AS (
    SELECT producto_id, CAST(coalesce(sum(subtotal), 0) AS DECIMAL(20, 2)) AS ingresos, max(fecha_pedido) AS last_sold
    FROM productos LEFT JOIN sold USING (producto_id)
    GROUP BY producto_id
)
SELECT
    *,
    row_number() OVER best_first AS posicion,
    CAST(sum(ingresos) OVER best_first AS DECIMAL(20, 2)) AS cumulative,
    CASE
        WHEN ingresos <= 0 THEN 'D'
        WHEN cumulative - ingresos < 0.80 * sum(greatest(ingresos, 0)) OVER () THEN 'A'
        WHEN cumulative - ingresos < 0.95 * sum(greatest(ingresos, 0)) OVER () THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM catalogue
WINDOW best_first AS (ORDER BY ingresos DESC, producto_id)
