-- Uses: enrich_users, cleaned_profiles
WITH fields AS (
    SELECT unnest(['nombre', 'apellido', 'email', 'telefono', 'ciudad', 'edad', 'genero']) AS campo
), cells AS (
    SELECT
        campo,
        json_extract_string(to_json(u), campo) IS NULL AS was_null,
        json_extract_string(to_json(e), campo) IS NULL AS stays_null,
        json_extract_string(to_json(c), campo) IS NULL AS ends_null,
        (u.usuario_id IN (SELECT usuario_id FROM llamadas)) IS TRUE AS has_call
    FROM usuarios_lote u JOIN enrich_users e USING (seq) JOIN cleaned_profiles c USING (seq), fields
    WHERE origin = 'filled'
)
SELECT
    campo,
    count(*) FILTER (was_null) AS n_missing,
    count(*) FILTER (was_null AND NOT stays_null) AS n_filled,
    count(*) FILTER (was_null AND NOT has_call) AS n_no_call,
    count(*) FILTER (stays_null AND has_call) AS n_not_found,
    count(*) FILTER (ends_null) AS n_null_after
FROM fields LEFT JOIN cells USING (campo)
GROUP BY campo
