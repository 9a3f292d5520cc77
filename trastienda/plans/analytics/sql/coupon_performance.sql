WITH marked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY usuario_id ORDER BY fecha_pedido, pedido_id) = 1 AS is_first,
        count(*) OVER (
            PARTITION BY usuario_id ORDER BY fecha_pedido
            RANGE BETWEEN INTERVAL 1 DAY FOLLOWING AND INTERVAL 90 DAYS FOLLOWING
        ) AS soon_after
    FROM pedidos
)
SELECT
    cupon_id,
    count(*) AS total_pedidos,
    count(DISTINCT usuario_id) AS clientes,
    CAST(sum(descuento) AS DECIMAL(20, 2)) AS descuento_total,
    CAST(sum(total) AS DECIMAL(20, 2)) AS gasto_total,
    count(*) FILTER (is_first) AS first_orders,
    count(*) FILTER (is_first AND soon_after > 0) AS came_back
FROM marked
GROUP BY cupon_id
