WITH kept_users AS (
    SELECT usuario_id AS id, row_number() OVER (ORDER BY md5('42' || usuario_id), usuario_id) AS place
    FROM usuarios
    QUALIFY place <= 500
), first_orders AS (
    SELECT pedido_id, place AS user_place
    FROM pedidos JOIN kept_users ON id = usuario_id
    QUALIFY row_number() OVER (PARTITION BY usuario_id ORDER BY pedido_id) <= 2
), kept_orders AS (
    SELECT pedido_id AS id, row_number() OVER (ORDER BY user_place, pedido_id) AS place
    FROM first_orders
    QUALIFY place <= 500
)
SELECT tabla, id, CAST(place AS INTEGER) AS posicion FROM (
    SELECT 'usuarios' AS tabla, * FROM kept_users
    UNION ALL SELECT 'pedidos', * FROM kept_orders
    UNION ALL SELECT 'detalle_pedido', detalle_id, row_number() OVER (ORDER BY place, detalle_id) AS n
    FROM detalle_pedido JOIN kept_orders ON id = pedido_id QUALIFY n <= 500
    UNION ALL SELECT 'productos', producto_id, row_number() OVER (ORDER BY producto_id) AS n
    FROM productos QUALIFY n <= 120
    UNION ALL SELECT 'categorias', categoria_id, row_number() OVER (ORDER BY categoria_id) AS n
    FROM categorias QUALIFY n <= 15
)
