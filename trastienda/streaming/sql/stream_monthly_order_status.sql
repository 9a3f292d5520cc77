-- Uses: typed_orders
SELECT
    CAST(date_trunc('month', fecha_pedido) AS DATE) AS mes,
    count(*) AS total_pedidos,
    count(*) FILTER (estado = 'Entregado') AS pedidos_entregados,
    count(*) FILTER (estado = 'Cancelado') AS pedidos_cancelados,
    CAST(sum(total) AS DECIMAL(20, 2)) AS importe_total
FROM (FROM typed_orders WHERE is_valid QUALIFY seq = max(seq) OVER (PARTITION BY pedido_id))
GROUP BY mes
