-- The mean is rounded in whole cents, because DuckDB divides decimals as doubles.
SELECT
    CAST(date_trunc('month', fecha_pedido) AS DATE) AS mes,
    count(DISTINCT pedido_id) AS total_pedidos,
    count(DISTINCT if(estado = 'Entregado', pedido_id, NULL)) AS pedidos_entregados,
    count(DISTINCT if(estado = 'Cancelado', pedido_id, NULL)) AS pedidos_cancelados,
    CAST(sum(detalle_pedido.subtotal) AS DECIMAL(20, 2)) AS ingresos_brutos,
    CAST((CAST(200 * sum(total) AS HUGEINT) + sign(sum(total)) * count(*)) // (2 * count(*)) * 0.01 AS DECIMAL(10, 2))
        AS ticket_promedio
FROM pedidos JOIN detalle_pedido USING (pedido_id)
GROUP BY ALL
