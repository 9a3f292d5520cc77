SELECT
    mes, ['ciudad', 'pais', NULL, 'total'][grouping(pais, ciudad) + 1] AS nivel, pais, ciudad,
    count(DISTINCT usuario_id) AS clientes,
    count(*) AS total_pedidos,
    CAST(sum(total) AS DECIMAL(20, 2)) AS gasto_total
FROM (SELECT *, CAST(date_trunc('month', fecha_pedido) AS DATE) AS mes FROM pedidos JOIN usuarios USING (usuario_id))
GROUP BY mes, ROLLUP (pais, ciudad)
