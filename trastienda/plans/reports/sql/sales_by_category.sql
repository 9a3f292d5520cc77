-- Uses: delivered_lines
SELECT
    mes, categoria,
    count(DISTINCT pedido_id) AS num_pedidos,
    CAST(sum(cantidad) AS BIGINT) AS unidades_vendidas,
    CAST(sum(subtotal) AS DECIMAL(20, 2)) AS ingresos
FROM delivered_lines
GROUP BY ALL
