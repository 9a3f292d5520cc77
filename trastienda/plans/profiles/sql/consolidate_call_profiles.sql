-- Uses: extract_call_profiles
SELECT
    usuario_id,
    count(*) AS n_calls,
    arg_min(COLUMNS('(.*)_llamada'), seq) AS '\1',
    CAST(list_unique([
        min(seq) FILTER (nombre_llamada IS NOT NULL), min(seq) FILTER (apellido_llamada IS NOT NULL),
        min(seq) FILTER (email_llamada IS NOT NULL), min(seq) FILTER (telefono_llamada IS NOT NULL),
        min(seq) FILTER (ciudad_llamada IS NOT NULL), min(seq) FILTER (edad_llamada IS NOT NULL),
        min(seq) FILTER (genero_llamada IS NOT NULL)
    ]) AS INTEGER) AS calls_used
FROM extract_call_profiles
GROUP BY usuario_id
