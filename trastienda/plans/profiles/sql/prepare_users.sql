-- Uses: cleaned_profiles
SELECT seq, usuario_id, nullif(COLUMNS(* EXCLUDE (seq, usuario_id)), '') FROM (
    SELECT
        seq, u.usuario_id, c.nombre, c.apellido, c.email, c.telefono, u.fecha_registro, u.pais, c.ciudad, c.edad,
        c.genero, u.estado_cuenta
    FROM usuarios_lote u JOIN cleaned_profiles c USING (seq)
    WHERE origin = 'filled'
)
