-- Uses: judged_responses
SELECT
    to_timestamp(floor(epoch_us(solicitado_en) / 3600e6) * 3600) AS hour_start, recurso,
    count(*) AS n_requests,
    count(*) FILTER (estado_http IS NULL) AS n_timeouts,
    count(*) FILTER (estado_http >= 400) AS n_http_errors,
    count(*) FILTER (estado_http < 400 AND NOT is_usable) AS n_bad_bodies,
    avg(duracion_ms) AS mean_ms,
    max(duracion_ms) AS max_ms
FROM judged_responses
GROUP BY ALL
