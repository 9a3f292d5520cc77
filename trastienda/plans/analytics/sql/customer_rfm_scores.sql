-- Uses: customer_summary
SELECT
    usuario_id, ultimo_pedido, total_pedidos, gasto_total,
    CAST(1 + 5 * (rank() OVER (ORDER BY ultimo_pedido) - 1) // count(*) OVER () AS INTEGER) AS r_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY total_pedidos) - 1) // count(*) OVER () AS INTEGER) AS f_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY gasto_total) - 1) // count(*) OVER () AS INTEGER) AS m_score
FROM customer_summary
