-- The records of usable responses. The maps hold the members that read as a number, a whole number, an amount or a day.
-- Uses: judged_responses
WITH listed AS (
    SELECT *, json_extract(body, '$.data[*]') AS records FROM judged_responses WHERE is_usable
), single AS (
    SELECT
        respuesta_id, recurso, clave, solicitado_en,
        CAST(generate_subscripts(records, 1) - 1 AS INTEGER) AS posicion, unnest(records) AS record
    FROM listed
), split AS (
    SELECT
        *,
        list_transform(json_keys(record), lambda k: {'k': k, 'v': trim(json_extract_string(record, k), ' ')})
            AS members,
        list_filter(members, lambda m: regexp_full_match(m.v, '[+-]?[0-9]+(\.[0-9]+)?')) AS numbers
    FROM single
)
SELECT
    * EXCLUDE (members, numbers),
    map_from_entries(numbers) AS number,
    map_from_entries(list_transform(numbers, lambda m: (m.k, TRY_CAST(split_part(m.v, '.', 1) AS BIGINT)))) AS whole,
    map_from_entries(list_transform(
        numbers, lambda m: (m.k, TRY_CAST(TRY_CAST(m.v AS DECIMAL(18, 2)) AS DECIMAL(10, 2)))
    )) AS amount,
    map_from_entries(list_transform(
        list_filter(members, lambda m: regexp_full_match(m.v, '[0-9]{4}-[0-9]{2}-[0-9]{2}')),
        lambda m: (m.k, TRY_CAST(m.v AS DATE))
    )) AS dates
FROM split
