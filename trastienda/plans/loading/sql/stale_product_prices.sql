-- Uses: checked_rows
WITH offers AS (
    SELECT
        seq, producto_id, cells['precio']::DECIMAL(10, 2) AS new_precio, cells['costo']::DECIMAL(10, 2) AS new_costo
    FROM productos_lote JOIN checked_rows USING (seq)
    WHERE tabla = 'productos' AND is_valid
    QUALIFY seq = max(seq) OVER (PARTITION BY producto_id)
)
SELECT
    producto_id, seq, precio, new_precio, costo, new_costo,
    if(precio > 0, (new_precio - precio) / precio, NULL) AS price_change
FROM productos JOIN offers USING (producto_id)
WHERE precio <> new_precio OR costo <> new_costo
