-- Uses: delivered_lines
SELECT
    categoria, genero, age_band,
    count(DISTINCT usuario_id) AS clientes,
    count(DISTINCT pedido_id) AS num_pedidos,
    CAST(sum(subtotal) AS DECIMAL(20, 2)) AS ingresos,
    sum(subtotal) / nullif(greatest(sum(sum(subtotal)) OVER (PARTITION BY genero, age_band), 0), 0) AS revenue_share
FROM delivered_lines
JOIN (SELECT *, CAST(floor(edad / 10) * 10 AS INTEGER) AS age_band FROM usuarios) USING (usuario_id)
GROUP BY categoria, genero, age_band
