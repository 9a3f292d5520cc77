-- Uses: first_call_profiles, cleaned_profiles
SELECT
    usuario_id, call_seq,
    coalesce(u.telefono, heard.telefono) AS telefono,
    coalesce(u.ciudad, heard.ciudad) AS ciudad,
    coalesce(u.edad, edad_llamada) AS edad,
    coalesce(u.genero, heard.genero) AS genero
FROM usuarios u JOIN first_call_profiles USING (usuario_id) JOIN cleaned_profiles heard USING (usuario_id)
WHERE origin = 'heard' AND (u.telefono IS NULL OR u.ciudad IS NULL OR u.edad IS NULL OR u.genero IS NULL)
