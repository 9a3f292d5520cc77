-- Profiles of every origin in cleaned form: incoming, incoming after filling, stored, and heard on the first call.
-- Uses: enrich_users, first_call_profiles
WITH profiles AS (
    SELECT 'incoming' AS origin, * FROM usuarios_lote
    UNION ALL BY NAME SELECT 'filled' AS origin, * FROM enrich_users
    UNION ALL BY NAME SELECT 'stored' AS origin, * FROM usuarios
    UNION ALL BY NAME SELECT 'heard' AS origin, usuario_id, COLUMNS('(.*)_llamada') AS '\1' FROM first_call_profiles
), spaced AS (
    SELECT
        origin, seq, usuario_id, edad,
        trim(regexp_replace(
            COLUMNS('^(nombre|apellido|email|telefono|ciudad|genero)$'), '[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g'
        ), ' ') AS '\1'
    FROM profiles
)
SELECT
    origin, seq, usuario_id, edad,
    array_to_string(list_transform(
        regexp_extract_all(COLUMNS('^(nombre|apellido|ciudad)$'), '[\p{Lu}\p{Ll}\p{Lt}ªº]+|[^\p{Lu}\p{Ll}\p{Lt}ªº]*'),
        lambda run: upper(run[1]) || lower(run[2:])
    ), '') AS '\1',
    lower(email) AS email,
    nullif(regexp_extract(regexp_replace(
        regexp_replace(trim(regexp_replace(telefono, '[xX]\p{Nd}+$', ''), ' '), '(?i)(ext\.?|extension) ?\p{Nd}+$', ''),
        '\P{Nd}', '', 'g'
    ), '^.{7,15}$'), '') AS telefono,
    CASE
        WHEN genero IN ('F', 'f', 'Mujer', 'mujer') THEN 'Femenino'
        WHEN genero IN ('M', 'm', 'Hombre', 'hombre') THEN 'Masculino'
        WHEN genero IN ('No binario', 'no binario', 'otro') THEN 'Otro'
        ELSE genero
    END AS genero
FROM spaced
