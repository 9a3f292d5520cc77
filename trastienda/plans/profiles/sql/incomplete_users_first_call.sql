WITH callers AS (
    SELECT usuario_id, count(DISTINCT seq) AS n, min(seq) AS call_seq, arg_min_null(transcripcion, seq) AS transcripcion
    FROM llamadas
    GROUP BY usuario_id
)
SELECT
    seq, usuario_id,
    concat_ws(
        ',', if(nombre IS NULL, 'nombre', NULL), if(apellido IS NULL, 'apellido', NULL),
        if(email IS NULL, 'email', NULL), if(telefono IS NULL, 'telefono', NULL), if(ciudad IS NULL, 'ciudad', NULL),
        if(edad IS NULL, 'edad', NULL), if(genero IS NULL, 'genero', NULL)
    ) AS missing_fields,
    coalesce(n, 0) AS n_calls, call_seq, transcripcion
FROM usuarios_lote LEFT JOIN callers USING (usuario_id)
WHERE missing_fields <> ''
