-- Each response once, with its body as JSON if it is an object, and whether it gives records.
SELECT
    * EXCLUDE (cuerpo, parsed),
    if(json_type(parsed) = 'OBJECT', parsed, NULL) AS body,
    (estado_http < 400 AND json_type(body, 'data') = 'ARRAY') IS TRUE AS is_usable
FROM (SELECT DISTINCT *, if(json_valid(cuerpo), cuerpo, NULL) AS parsed FROM respuestas_api)
