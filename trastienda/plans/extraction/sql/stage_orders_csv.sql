SELECT seq, pedido_id, usuario_id, nullif(COLUMNS(* EXCLUDE (seq, pedido_id, usuario_id, extraido_en)), '')
FROM pedidos_lote
