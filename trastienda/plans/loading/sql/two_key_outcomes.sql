-- The outcomes of categories and users, which have two unique keys. Rows that clash are walked through one by one.
-- Uses: checked_rows
WITH RECURSIVE claims AS (
    SELECT tabla, seq, is_valid, cells['categoria_id']::BIGINT AS id, left(cells['nombre'], 100) AS second_key
    FROM checked_rows WHERE tabla = 'categorias'
    UNION ALL
    SELECT tabla, seq, is_valid, cells['usuario_id']::BIGINT, left(cells['email'], 150)
    FROM checked_rows WHERE tabla = 'usuarios'
), held AS (
    SELECT 'categorias' AS tabla, categoria_id AS id, nombre AS second_key FROM categorias
    UNION ALL SELECT 'usuarios', usuario_id, email FROM usuarios
), open_claims AS (
    SELECT *, count(*) OVER (PARTITION BY tabla, id) + count(*) OVER (PARTITION BY tabla, second_key) > 2 AS clashes
    FROM claims ANTI JOIN held a USING (tabla, id) ANTI JOIN held b USING (tabla, second_key)
    WHERE is_valid
), queue AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY tabla ORDER BY seq) AS turn FROM open_claims WHERE clashes
), walk(tabla, turn, seq, wins, ids, second_keys) AS (
    SELECT tabla, turn, seq, true, [id], [second_key] FROM queue WHERE turn = 1
    UNION ALL
    SELECT
        q.tabla, q.turn, q.seq,
        NOT (list_contains(ids, id) OR list_contains(second_keys, second_key)) AS is_free,
        if(is_free, list_append(ids, id), ids),
        if(is_free, list_append(second_keys, second_key), second_keys)
    FROM walk w JOIN queue q ON q.tabla = w.tabla AND q.turn = w.turn + 1
), winners AS (
    SELECT tabla, seq, wins FROM walk UNION ALL SELECT tabla, seq, true FROM open_claims WHERE NOT clashes
)
SELECT tabla, seq, id, CASE WHEN NOT is_valid THEN 'invalid' WHEN wins THEN 'inserted' ELSE 'duplicate' END AS outcome
FROM claims LEFT JOIN winners USING (tabla, seq)
