-- Uses: clean_users
WITH shared AS (
    SELECT email FROM clean_users WHERE email <> '' GROUP BY email HAVING count(DISTINCT usuario_id) > 1
)
SELECT
    pais,
    count(*) AS n_rows,
    count(*) FILTER (u.telefono IS NULL) AS phone_missing,
    count(*) FILTER (u.telefono IS NOT NULL AND c.telefono IS NULL) AS phone_rejected,
    count(*) FILTER (coalesce(c.email, '') = '') AS email_missing,
    count(*) FILTER (c.email IN (FROM shared)) AS email_shared,
    count(*) FILTER (c.genero NOT IN ('Femenino', 'Masculino', 'Otro')) AS gender_unmapped
FROM usuarios_lote u JOIN clean_users c USING (seq)
GROUP BY pais
