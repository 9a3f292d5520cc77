-- Uses: typed_orders, inserted_orders, load_users
SELECT * EXCLUDE (seq, n_unreadable, is_valid) REPLACE (left(estado, 50) AS estado)
FROM typed_orders
WHERE is_valid
    AND usuario_id IN (SELECT usuario_id FROM load_users WHERE outcome = 'inserted')
    AND pedido_id NOT IN (SELECT pedido_id FROM pedidos UNION ALL SELECT pedido_id FROM inserted_orders)
QUALIFY seq = min(seq) OVER (PARTITION BY pedido_id)
