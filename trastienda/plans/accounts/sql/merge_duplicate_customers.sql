-- Uses: cleaned_profiles, customer_identity_groups
WITH named AS (SELECT usuario_id, nombre AS given_name FROM cleaned_profiles WHERE origin = 'stored'),
accounts AS (
    SELECT usuarios.*, first(usuario_id) OVER (
        PARTITION BY group_id, given_name, if(given_name <> '', NULL, usuario_id) ORDER BY fecha_registro, usuario_id
    ) AS survivor_id
    FROM usuarios JOIN named USING (usuario_id) JOIN customer_identity_groups USING (usuario_id)
), spent AS (SELECT usuario_id, count(*) AS n, sum(total) AS amount FROM pedidos GROUP BY usuario_id)
SELECT
    any_value(COLUMNS('^(usuario_id|nombre|apellido|email|telefono|fecha_registro|pais|ciudad|edad|genero)$')
              ORDER BY fecha_registro, usuario_id) AS '\1',
    count(*) AS n_accounts,
    coalesce(sum(n), 0)::BIGINT AS total_pedidos,
    coalesce(sum(amount), 0)::DECIMAL(20, 2) AS gasto_total
FROM accounts LEFT JOIN spent USING (usuario_id)
GROUP BY survivor_id
