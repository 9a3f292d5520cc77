-- Uses: fetched_lines, ingest_orders
SELECT * EXCLUDE (clave, solicitado_en) FROM fetched_lines WHERE clave IN (SELECT pedido_id::VARCHAR FROM ingest_orders)
