SELECT
    pedido_id, usuario_id, fecha_pedido,
    row_number() OVER history AS order_no,
    CAST(fecha_pedido - lag(fecha_pedido) OVER history AS INTEGER) AS days_since_previous,
    CAST(sum(total) OVER history AS DECIMAL(20, 2)) AS running_spend
FROM pedidos
WINDOW history AS (PARTITION BY usuario_id ORDER BY fecha_pedido, pedido_id)
