-- Uses: judged_responses, ingest_user_pages, ingest_orders
WITH needed(recurso, clave) AS (
    SELECT 'pedidos', usuario_id::VARCHAR FROM ingest_user_pages
    UNION SELECT 'llamadas', usuario_id::VARCHAR FROM ingest_user_pages
    WHERE list_count([nombre, apellido, email, telefono, ciudad, edad::VARCHAR, genero]) < 7
    UNION SELECT 'detalle_pedido', pedido_id::VARCHAR FROM ingest_orders
)
SELECT
    recurso, clave,
    count(respuesta_id) AS attempts,
    arg_max_null(estado_http, respuesta_id) AS last_status,
    arg_max(solicitado_en, respuesta_id) AS last_attempt
FROM needed LEFT JOIN judged_responses USING (recurso, clave)
WHERE clave IS NOT NULL
GROUP BY recurso, clave
HAVING count(*) FILTER (is_usable) = 0
