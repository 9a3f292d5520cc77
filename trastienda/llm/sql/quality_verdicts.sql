WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS number FROM split),
triples AS (
    SELECT doc_id, number, word || ' ' || lead(word) OVER in_order || ' ' || lead(word, 2) OVER in_order AS triple
    FROM words WINDOW in_order AS (PARTITION BY doc_id ORDER BY number)),
repeated AS (SELECT doc_id, number FROM triples QUALIFY count(triple) OVER (PARTITION BY doc_id, triple) > 1),
repeats AS (SELECT doc_id, count(DISTINCT number + step) AS n FROM repeated, range(3) steps(step) GROUP BY doc_id),
counts AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
           length(regexp_replace(body, '[^\pL\pM]', '', 'g')) AS n_letters,
           length(regexp_replace(body, '\P{Lu}', '', 'g')) AS n_capitals, len(lines) AS n_lines,
           len([line FOR line IN lines IF regexp_matches(line, '^\s*[-•·‣◦]')]) AS n_bullet_lines,
           len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)\s*$')]) AS n_cut_off_lines
    FROM split LEFT JOIN repeats USING (doc_id))
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT (base_failed OR 10 * n_symbols > n_words OR word_chars NOT BETWEEN 3 * n_words AND 15 * n_words
            OR 10 * n_letters < 6 * word_chars OR 2 * n_capitals > n_letters
            OR n_dup_lines > 2 AND 10 * n_dup_lines > 3 * n_lines
            OR n_bullet_lines > 2 AND 10 * n_bullet_lines > 9 * n_lines
            OR n_cut_off_lines > 2 AND 10 * n_cut_off_lines > 3 * n_lines) AS kept
FROM counts
