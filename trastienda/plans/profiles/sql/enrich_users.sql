-- Uses: first_call_profiles
SELECT
    seq, usuario_id,
    coalesce(u.nombre, nombre_llamada) AS nombre,
    coalesce(u.apellido, apellido_llamada) AS apellido,
    coalesce(u.email, email_llamada) AS email,
    coalesce(u.telefono, telefono_llamada) AS telefono,
    coalesce(u.ciudad, ciudad_llamada) AS ciudad,
    coalesce(u.edad, edad_llamada::VARCHAR) AS edad,
    coalesce(u.genero, genero_llamada) AS genero,
    (u.nombre IS NULL AND nombre_llamada IS NOT NULL)::INTEGER
        + (u.apellido IS NULL AND apellido_llamada IS NOT NULL)::INTEGER
        + (u.email IS NULL AND email_llamada IS NOT NULL)::INTEGER
        + (u.telefono IS NULL AND telefono_llamada IS NOT NULL)::INTEGER
        + (u.ciudad IS NULL AND ciudad_llamada IS NOT NULL)::INTEGER
        + (u.edad IS NULL AND edad_llamada IS NOT NULL)::INTEGER
        + (u.genero IS NULL AND genero_llamada IS NOT NULL)::INTEGER AS n_filled
FROM usuarios_lote u LEFT JOIN first_call_profiles USING (usuario_id)
