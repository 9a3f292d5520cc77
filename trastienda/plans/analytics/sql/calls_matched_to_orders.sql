WITH calls AS (
    SELECT DISTINCT usuario_id, seq, CAST(make_timestamp(epoch_us(fecha_llamada)) AS DATE) AS call_date FROM llamadas
)
SELECT c.usuario_id, seq, call_date, pedido_id, estado, CAST(call_date - fecha_pedido AS INTEGER) AS days_after
FROM calls c LEFT JOIN pedidos o ON o.usuario_id = c.usuario_id AND fecha_pedido BETWEEN call_date - 30 AND call_date
QUALIFY row_number() OVER (PARTITION BY c.usuario_id, seq ORDER BY fecha_pedido DESC, pedido_id DESC) = 1
