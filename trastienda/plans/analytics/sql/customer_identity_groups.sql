-- Uses: cleaned_profiles
WITH RECURSIVE accounts AS (
    FROM cleaned_profiles WHERE origin IN ('stored', 'incoming') AND usuario_id IS NOT NULL
), contacts AS (
    SELECT usuario_id, email AS contact FROM accounts WHERE contains(email, '@')
    UNION SELECT usuario_id, telefono FROM accounts
), links AS MATERIALIZED (
    SELECT DISTINCT a.usuario_id, b.usuario_id AS neighbour FROM contacts a JOIN contacts b USING (contact)
), reach(usuario_id, reached) AS (
    SELECT usuario_id, usuario_id FROM accounts
    UNION SELECT reach.usuario_id, neighbour FROM reach JOIN links ON links.usuario_id = reached
)
SELECT usuario_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY usuario_id
