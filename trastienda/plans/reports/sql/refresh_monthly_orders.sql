-- Uses: inserted_orders, typed_lines, load_order_lines
WITH new_lines AS (FROM typed_lines WHERE seq IN (SELECT seq FROM load_order_lines WHERE outcome = 'inserted'))
SELECT
    CAST(date_trunc('month', fecha_pedido) AS DATE) AS mes,
    count(DISTINCT pedido_id) AS total_pedidos,
    count(DISTINCT if(estado = 'Entregado', pedido_id, NULL)) AS pedidos_entregados,
    count(DISTINCT if(estado = 'Cancelado', pedido_id, NULL)) AS pedidos_cancelados,
    CAST(sum(d.subtotal) AS DECIMAL(20, 2)) AS ingresos_brutos,
    CAST((CAST(200 * sum(total) AS HUGEINT) + sign(sum(total)) * count(*)) // (2 * count(*)) * 0.01 AS DECIMAL(10, 2))
        AS ticket_promedio,
    count(coalesce(o.seq, d.seq)) AS new_lines
FROM (FROM pedidos UNION ALL BY NAME FROM inserted_orders) o
JOIN (FROM detalle_pedido UNION ALL BY NAME FROM new_lines) d USING (pedido_id)
GROUP BY ALL
