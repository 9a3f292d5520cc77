-- Uses: fetched_records
SELECT
    respuesta_id, posicion, whole['usuario_id'] AS usuario_id, record ->> 'nombre' AS nombre,
    record ->> 'apellido' AS apellido, record ->> 'email' AS email, record ->> 'telefono' AS telefono,
    dates['fecha_registro'] AS fecha_registro, record ->> 'pais' AS pais, record ->> 'ciudad' AS ciudad,
    TRY_CAST(TRY_CAST(number['edad'] AS DECIMAL(18, 0)) AS INTEGER) AS edad, record ->> 'genero' AS genero,
    record ->> 'estado_cuenta' AS estado_cuenta
FROM fetched_records
WHERE recurso = 'usuarios'
