-- Uses: customer_summary
WITH favourites AS (
    SELECT usuario_id, c.nombre AS main_categoria
    FROM detalle_pedido d
    JOIN pedidos USING (pedido_id) JOIN productos USING (producto_id) JOIN categorias c USING (categoria_id)
    GROUP BY usuario_id, categoria_id, c.nombre
    QUALIFY row_number() OVER (PARTITION BY usuario_id ORDER BY sum(d.subtotal) DESC, categoria_id) = 1
)
SELECT
    pais, CAST(row_number() OVER (PARTITION BY pais ORDER BY gasto_total DESC, usuario_id) AS INTEGER) AS posicion,
    usuario_id, cliente, gasto_total,
    gasto_total / nullif(greatest(sum(gasto_total) OVER (PARTITION BY pais), 0), 0) AS spend_share,
    main_categoria
FROM customer_summary LEFT JOIN favourites USING (usuario_id)
QUALIFY posicion <= 100
