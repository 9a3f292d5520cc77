WITH gaps AS (
    SELECT
        *,
        epoch_us(fecha_llamada)
            - lag(epoch_us(fecha_llamada)) OVER (PARTITION BY usuario_id ORDER BY fecha_llamada, seq) AS gap
    FROM (SELECT DISTINCT usuario_id, seq, fecha_llamada FROM llamadas WHERE fecha_llamada IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (gap > 86400e6) OVER (PARTITION BY usuario_id ORDER BY fecha_llamada, seq) AS episode
    FROM gaps
)
SELECT usuario_id, min(fecha_llamada) AS first_call, max(fecha_llamada) AS last_call, count(*) AS n_calls
FROM numbered
GROUP BY usuario_id, episode
