-- Uses: typed_orders, inserted_orders
SELECT seq, pedido_id, CASE
    WHEN (usuario_id IN (SELECT usuario_id FROM usuarios)) IS NOT TRUE THEN 'orphan'
    WHEN NOT is_valid THEN 'invalid'
    WHEN seq IN (SELECT seq FROM inserted_orders) THEN 'inserted'
    ELSE 'duplicate'
END AS outcome
FROM typed_orders
