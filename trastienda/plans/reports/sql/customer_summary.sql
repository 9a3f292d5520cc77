-- The mean is rounded in whole cents, because DuckDB divides decimals as doubles.
SELECT
    usuario_id, nombre || ' ' || apellido AS cliente, pais, ciudad, genero,
    count(*) AS total_pedidos,
    CAST(sum(total) AS DECIMAL(20, 2)) AS gasto_total,
    CAST((CAST(200 * sum(total) AS HUGEINT) + sign(sum(total)) * count(*)) // (2 * count(*)) * 0.01 AS DECIMAL(10, 2))
        AS ticket_promedio,
    max(fecha_pedido) AS ultimo_pedido
FROM pedidos JOIN usuarios USING (usuario_id)
GROUP BY ALL
