-- Uses: ingest_user_pages
SELECT
    usuario_id,
    if(erased, 'Borrado', COLUMNS('^(nombre|apellido)$')) AS '\1',
    if(erased, usuario_id || '@borrado.invalid', email) AS email,
    if(erased, NULL, COLUMNS('^(telefono|ciudad|edad|genero)$')) AS '\1',
    erased,
    (SELECT count(DISTINCT seq) FROM llamadas WHERE usuario_id = u.usuario_id AND NOT erased) AS n_calls,
    (SELECT count(*) FROM usuarios_lote WHERE usuario_id = u.usuario_id AND NOT erased) AS n_batch_rows,
    (SELECT count(*) FROM ingest_user_pages WHERE usuario_id = u.usuario_id AND NOT erased) AS n_log_records
FROM (SELECT *, estado_cuenta = 'Inactivo' AS erased FROM usuarios) u
