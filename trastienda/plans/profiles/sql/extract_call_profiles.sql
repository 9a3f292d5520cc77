-- Uses: spoken_lines
SELECT
    usuario_id, seq,
    arg_max(split_part(person, ' ', 1), line_no) FILTER (rule_no = 5) AS nombre_llamada,
    arg_max(substr(person, strpos(person, ' ') + 1), line_no) FILTER (rule_no = 5) AS apellido_llamada,
    arg_max(lower(address), line_no) FILTER (rule_no = 6) AS email_llamada,
    arg_max(phone, line_no) FILTER (rule_no = 1) AS telefono_llamada,
    arg_max(array_to_string(
        list_transform(regexp_extract_all(city, '\pL+\PL*'), lambda word: upper(word[1]) || lower(word[2:])), ''
    ), line_no) FILTER (rule_no = 7) AS ciudad_llamada,
    arg_max(TRY_CAST(age AS INTEGER), line_no) FILTER (rule_no = 2) AS edad_llamada,
    arg_max_null(
        CASE WHEN rule_no = 3 THEN upper(gender[1]) || lower(gender[2:]) WHEN length(gender_alias) > 1 THEN 'Otro' END,
        line_no
    ) FILTER (rule_no IN (3, 4)) AS genero_llamada
FROM (SELECT DISTINCT usuario_id, seq FROM llamadas) LEFT JOIN spoken_lines USING (usuario_id, seq)
GROUP BY usuario_id, seq
