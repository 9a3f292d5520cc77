SELECT
    sucursal_id, CAST(date_trunc('month', fecha_pedido) AS DATE) AS mes,
    count(*) AS total_pedidos,
    count(*) FILTER (estado = 'Entregado') AS pedidos_entregados,
    count(*) FILTER (estado = 'Cancelado') AS pedidos_cancelados,
    pedidos_cancelados / total_pedidos AS cancel_rate,
    CAST(sum(costo_envio) AS DECIMAL(20, 2)) AS envio_total,
    CAST((CAST(200 * sum(total) AS HUGEINT) + sign(sum(total)) * count(*)) // (2 * count(*)) * 0.01 AS DECIMAL(10, 2))
        AS mean_ticket,
    list(total ORDER BY total)[(count(*) + 1) // 2] AS median_ticket
FROM pedidos
GROUP BY sucursal_id, mes
