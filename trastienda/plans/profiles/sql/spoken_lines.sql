-- Every customer line with what each rule captures in it. White space and word boundaries are spelled out, because
-- DuckDB's shorthands cover only ASCII.
WITH split AS (
    SELECT DISTINCT usuario_id, seq, string_split(
        regexp_replace(transcripcion, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'), chr(10)
    ) AS texts
    FROM llamadas
), numbered AS (
    SELECT usuario_id, seq, CAST(generate_subscripts(texts, 1) AS INTEGER) AS line_no, unnest(texts) AS line_text
    FROM split
), asked AS (
    SELECT
        *,
        last_value(if(starts_with(line_text, 'Agente:'), line_text, NULL) IGNORE NULLS)
            OVER (PARTITION BY usuario_id, seq ORDER BY line_no) AS question,
        regexp_replace(line_text, '[^\PZ ]|[\t-\r\x1c-\x1f\x85]', chr(9), 'g') AS plain
    FROM numbered
    QUALIFY starts_with(line_text, 'Cliente:')
), captured AS (
    SELECT
        *,
        regexp_replace(regexp_extract(
            replace(plain, 'Cliente:', ''), '(?i)(?:número es|teléfono es|es el|es)\s*([+\p{Nd}\s.()-]+)', 1
        ), '[^+\p{Nd}]', '', 'g') AS phone,
        regexp_extract(plain, '[Tt]engo\s+(\d{1,3})\s+años', 1) AS age,
        regexp_extract(plain || ' ', '(?i)[^\pL\pN_](femenino|masculino|mujer|hombre|no binario|otro)[^\pL\pN_]', 1)
            AS gender,
        regexp_extract(plain || ' ', '(?i)[^\pL\pN_](f|m|nobinario|no-binario)[^\pL\pN_]', 1) AS gender_alias,
        regexp_extract(plain, '(?i)(?:me llamo|soy|con|habla)\s+([a-záéíóúñ]{2,}(?: [a-záéíóúñ]{2,})+)', 1) AS person,
        regexp_extract(plain, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}') AS address,
        regexp_extract(
            line_text,
            '(?i)(?:soy de|vivo en|ciudad es|resido en)[\pZ\t-\r\x1c-\x1f\x85]+'
                || '([a-záéíóúñ]{2,}(?:[\pZ\t-\r\x1c-\x1f\x85]+[a-záéíóúñ]+)*)',
            1
        ) AS city
    FROM asked
)
SELECT *, CASE
    WHEN regexp_full_match(phone, '\+?\p{Nd}{7,15}') THEN 1
    WHEN age <> '' THEN 2
    WHEN gender <> '' THEN 3
    WHEN gender_alias <> '' THEN 4
    WHEN person <> '' THEN 5
    WHEN address <> '' THEN 6
    WHEN city <> '' THEN 7
END AS rule_no
FROM captured
