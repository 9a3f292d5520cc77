-- Valid incoming orders of stored users, as they would be stored.
-- Uses: typed_orders
SELECT * EXCLUDE (n_unreadable, is_valid) REPLACE (left(estado, 50) AS estado)
FROM typed_orders SEMI JOIN usuarios USING (usuario_id)
WHERE is_valid
