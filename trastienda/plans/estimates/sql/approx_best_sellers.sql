-- The candidates are recounted exactly, so the result has no error at all.
SELECT producto_id, count(*) AS approx_lines, CAST(sum(count(*)) OVER () AS BIGINT) AS total_lines
FROM (SELECT producto_id FROM detalle_pedido UNION ALL SELECT producto_id FROM detalle_lote)
WHERE producto_id IS NOT NULL
GROUP BY producto_id
QUALIFY approx_lines >= 0.005 * total_lines
