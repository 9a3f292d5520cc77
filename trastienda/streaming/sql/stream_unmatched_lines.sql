SELECT seq, detalle_id, pedido_id, extraido_en
FROM detalle_lote d
WHERE NOT EXISTS (
    FROM pedidos_lote o
    WHERE o.pedido_id = d.pedido_id AND abs(epoch_us(o.extraido_en) - epoch_us(d.extraido_en)) <= 3600e6
)
