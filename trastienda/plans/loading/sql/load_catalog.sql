-- Uses: checked_rows, two_key_outcomes
WITH categories AS (
    FROM two_key_outcomes WHERE tabla = 'categorias'
), products AS (
    SELECT
        tabla, seq, producto_id AS id, is_valid,
        producto_id IN (SELECT producto_id FROM productos) AS is_stored,
        categoria_id IN (
            SELECT categoria_id FROM categorias UNION SELECT id FROM categories WHERE outcome = 'inserted'
        ) AS has_category
    FROM productos_lote JOIN checked_rows USING (seq)
    WHERE tabla = 'productos'
)
FROM categories
UNION ALL
SELECT tabla, seq, id, CASE
    WHEN NOT is_valid THEN 'invalid'
    WHEN is_stored OR seq > min(seq) FILTER (is_valid AND has_category) OVER (PARTITION BY id) THEN 'duplicate'
    WHEN NOT has_category THEN 'orphan'
    ELSE 'inserted'
END
FROM products
