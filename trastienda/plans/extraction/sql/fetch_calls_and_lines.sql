-- Uses: judged_responses, ingest_user_pages, ingest_orders
WITH needed(recurso, clave) AS (
    SELECT 'llamadas', usuario_id::VARCHAR FROM ingest_user_pages
    WHERE list_count([nombre, apellido, email, telefono, ciudad, edad::VARCHAR, genero]) < 7
    UNION SELECT 'detalle_pedido', pedido_id::VARCHAR FROM ingest_orders
), answers AS (
    FROM judged_responses QUALIFY respuesta_id = min(respuesta_id) OVER (PARTITION BY recurso, clave)
)
SELECT
    recurso, clave, respuesta_id,
    CASE
        WHEN estado_http IS NULL THEN 'no_answer' WHEN estado_http >= 400 THEN 'http_error'
        WHEN body IS NULL THEN 'bad_body' ELSE 'ok'
    END AS outcome,
    CAST(if(outcome = 'ok', coalesce(json_array_length(body, 'data'), 0), NULL) AS INTEGER) AS n_records
FROM needed LEFT JOIN answers USING (recurso, clave)
WHERE clave IS NOT NULL
