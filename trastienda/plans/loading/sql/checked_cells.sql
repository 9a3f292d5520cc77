-- Every cell of the five batches with its converted value, as text, and the first rule that it breaks.
WITH rules(tabla, columnas, kind, required, max_length, lowest, highest) AS (VALUES
    ('categorias', ['categoria_id'], 'id', true, NULL, NULL, NULL),
    ('categorias', ['nombre'], 'text', true, 100, NULL, NULL),
    ('categorias', ['descripcion'], 'text', false, 100, NULL, NULL),
    ('categorias', ['activa'], 'flag', true, NULL, NULL, NULL),
    ('productos', ['producto_id', 'categoria_id', 'proveedor_id'], 'id', true, NULL, NULL, NULL),
    ('productos', ['nombre'], 'text', true, 150, NULL, NULL),
    ('productos', ['precio', 'costo'], 'money', true, NULL, 0, NULL),
    ('productos', ['descripcion'], 'text', false, 100, NULL, NULL),
    ('productos', ['activo'], 'flag', true, NULL, NULL, NULL),
    ('usuarios', ['usuario_id'], 'id', true, NULL, NULL, NULL),
    ('usuarios', ['nombre', 'apellido'], 'text', true, 100, NULL, NULL),
    ('usuarios', ['email'], 'text', true, 150, NULL, NULL),
    ('usuarios', ['telefono', 'genero'], 'text', false, 20, NULL, NULL),
    ('usuarios', ['fecha_registro'], 'date', true, NULL, NULL, NULL),
    ('usuarios', ['pais'], 'text', false, 60, NULL, NULL),
    ('usuarios', ['ciudad'], 'text', false, 100, NULL, NULL),
    ('usuarios', ['edad'], 'age', false, NULL, 0, 120),
    ('usuarios', ['estado_cuenta'], 'text', true, 20, NULL, NULL),
    ('pedidos', ['pedido_id', 'usuario_id'], 'id', true, NULL, NULL, NULL),
    ('pedidos', ['fecha_pedido'], 'date', true, NULL, NULL, NULL),
    ('pedidos', ['estado'], 'text', true, 50, NULL, NULL),
    ('pedidos', ['subtotal', 'descuento', 'costo_envio', 'total'], 'money', true, NULL, NULL, NULL),
    ('pedidos', ['direccion_envio_id', 'sucursal_id', 'cupon_id'], 'id', false, NULL, NULL, NULL),
    ('pedidos', ['notas'], 'text', false, NULL, NULL, NULL),
    ('detalle_pedido', ['detalle_id', 'pedido_id', 'producto_id'], 'id', true, NULL, NULL, NULL),
    ('detalle_pedido', ['cantidad'], 'units', true, NULL, 1, NULL),
    ('detalle_pedido', ['precio_unitario'], 'money', true, NULL, 0, NULL),
    ('detalle_pedido', ['descuento_porcentaje'], 'percent', true, NULL, NULL, NULL),
    ('detalle_pedido', ['subtotal'], 'money', true, NULL, NULL, NULL)
), records AS (
    SELECT 'categorias' AS tabla, seq, to_json(b) AS record FROM categorias_lote b
    UNION ALL SELECT 'productos', seq, to_json(b) FROM productos_lote b
    UNION ALL SELECT 'usuarios', seq, to_json(b) FROM usuarios_lote b
    UNION ALL SELECT 'pedidos', seq, to_json(b) FROM pedidos_lote b
    UNION ALL SELECT 'detalle_pedido', seq, to_json(b) FROM detalle_lote b
), cells AS (
    SELECT
        * EXCLUDE (record, columnas),
        nullif(json_extract_string(record, columna), '') AS cell,
        trim(cell, ' ') AS bare,
        if(regexp_full_match(bare, '[+-]?[0-9]+(\.[0-9]+)?'), bare, NULL) AS number
    FROM records JOIN (SELECT *, unnest(columnas) AS columna FROM rules) USING (tabla)
), converted AS (
    SELECT *, CASE kind
        WHEN 'text' THEN cell
        WHEN 'id' THEN TRY_CAST(split_part(number, '.', 1) AS BIGINT)::VARCHAR
        WHEN 'units' THEN TRY_CAST(split_part(number, '.', 1) AS INTEGER)::VARCHAR
        WHEN 'age' THEN TRY_CAST(TRY_CAST(number AS DECIMAL(18, 0)) AS INTEGER)::VARCHAR
        WHEN 'money' THEN TRY_CAST(TRY_CAST(number AS DECIMAL(18, 2)) AS DECIMAL(10, 2))::VARCHAR
        WHEN 'percent' THEN TRY_CAST(TRY_CAST(number AS DECIMAL(18, 2)) AS DECIMAL(5, 2))::VARCHAR
        WHEN 'flag' THEN if(
            lower(bare) IN ('true', 'false'), lower(bare), regexp_matches(number, '^[+-]?0*[1-9]')::VARCHAR
        )
        WHEN 'date' THEN if(
            regexp_full_match(bare, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND bare >= '0001',
            TRY_CAST(bare AS DATE)::VARCHAR,
            NULL
        )
    END AS value
    FROM cells
)
SELECT tabla, seq, columna, value, CASE
    WHEN value IS NULL AND cell IS NOT NULL THEN 'type'
    WHEN value IS NULL AND required THEN 'required'
    WHEN length(rtrim(value, ' ')) > max_length THEN 'length'
    WHEN TRY_CAST(value AS DOUBLE) < lowest OR TRY_CAST(value AS DOUBLE) > highest THEN 'range'
END AS violation
FROM converted
