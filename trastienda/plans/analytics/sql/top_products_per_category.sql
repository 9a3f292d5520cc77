-- Uses: delivered_lines
SELECT
    mes, categoria,
    CAST(row_number() OVER (PARTITION BY mes, categoria ORDER BY sum(subtotal) DESC, producto_id) AS INTEGER)
        AS posicion,
    producto_id, producto,
    CAST(sum(cantidad) AS BIGINT) AS unidades,
    CAST(sum(subtotal) AS DECIMAL(20, 2)) AS ingresos,
    sum(subtotal) / nullif(greatest(sum(sum(subtotal)) OVER (PARTITION BY mes, categoria), 0), 0) AS revenue_share
FROM delivered_lines
GROUP BY mes, categoria, producto_id, producto
QUALIFY posicion <= 10
