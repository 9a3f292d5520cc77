SELECT columna, n_null, n_rows FROM (
    UNPIVOT (SELECT count(*) AS n_rows, count(*) - count(COLUMNS(* EXCLUDE (seq))) FROM usuarios_lote)
    ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME columna VALUE n_null
)
