-- DuckDB's own edit distance counts bytes. It only narrows the pairs; the exact test cuts out code points.
WITH people AS (
    SELECT
        usuario_id, lower(ciudad) AS ciudad, lower(nombre || ' ' || apellido) AS person,
        list_transform(range(length(person)), lambda i: left(person, i) || substr(person, i + 2)) AS cuts
    FROM usuarios
)
SELECT a.usuario_id AS usuario_a, b.usuario_id AS usuario_b, ciudad, CAST(a.person <> b.person AS INTEGER) AS distance
FROM people a JOIN people b USING (ciudad)
WHERE a.usuario_id < b.usuario_id AND CASE
    WHEN abs(length(a.person) - length(b.person)) > 1 OR levenshtein(a.person, b.person) > 4 THEN false
    ELSE list_contains(a.cuts, b.person) OR list_contains(b.cuts, a.person)
        OR len(list_filter(a.cuts, lambda cut, i: cut = b.cuts[i])) > 0
END
