-- Uses: acceptable_orders
WITH latest AS (
    SELECT * EXCLUDE (seq) FROM acceptable_orders QUALIFY seq = max(seq) OVER (PARTITION BY pedido_id)
), changed AS (
    FROM latest EXCEPT FROM pedidos
)
SELECT *, if(pedido_id IN (SELECT pedido_id FROM pedidos), 'updated', 'inserted') AS outcome FROM changed
UNION ALL
SELECT *, 'unchanged' FROM pedidos ANTI JOIN changed USING (pedido_id)
