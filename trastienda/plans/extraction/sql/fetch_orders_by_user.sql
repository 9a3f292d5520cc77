-- Uses: judged_responses, ingest_user_pages
WITH answers AS (
    FROM judged_responses WHERE recurso = 'pedidos' QUALIFY respuesta_id = min(respuesta_id) OVER (PARTITION BY clave)
)
SELECT
    usuario_id, respuesta_id,
    CASE
        WHEN estado_http IS NULL THEN 'no_answer' WHEN estado_http >= 400 THEN 'http_error'
        WHEN body IS NULL THEN 'bad_body' ELSE 'ok'
    END AS outcome,
    CAST(if(outcome = 'ok', coalesce(json_array_length(body, 'data'), 0), NULL) AS INTEGER) AS n_orders
FROM (SELECT DISTINCT usuario_id FROM ingest_user_pages WHERE usuario_id IS NOT NULL)
LEFT JOIN answers ON clave = usuario_id::VARCHAR
