-- The lines that one uninterrupted load inserts.
-- Uses: warehouse_outcomes, typed_lines
SELECT * EXCLUDE (seq, is_valid)
FROM typed_lines
WHERE seq IN (SELECT seq FROM warehouse_outcomes WHERE tabla = 'detalle_pedido' AND outcome = 'inserted')
