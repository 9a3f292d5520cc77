-- Uses: fetched_records
WITH entries AS (
    SELECT *, recurso = 'productos' AS is_product, if(is_product, 'activo', 'activa') AS flag
    FROM fetched_records
    WHERE recurso IN ('productos', 'categorias')
)
SELECT
    respuesta_id, posicion, recurso, clave, if(is_product, whole['producto_id'], NULL) AS producto_id,
    whole['categoria_id'] AS categoria_id, record ->> 'nombre' AS nombre,
    if(is_product, whole['proveedor_id'], NULL) AS proveedor_id, if(is_product, amount['precio'], NULL) AS precio,
    if(is_product, amount['costo'], NULL) AS costo, record ->> 'descripcion' AS descripcion,
    CASE lower(trim(json_extract_string(record, flag), ' '))
        WHEN 'true' THEN true WHEN 'false' THEN false ELSE regexp_matches(number[flag], '^[+-]?0*[1-9]')
    END AS activo
FROM entries
