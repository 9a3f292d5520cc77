-- Uses: basket_items
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY producto_id) AS n FROM basket_items)
SELECT
    a.producto_id AS producto_a, b.producto_id AS producto_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
    count(*) * (SELECT count(DISTINCT pedido_id) FROM basket_items) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.pedido_id = b.pedido_id AND a.producto_id < b.producto_id
GROUP BY a.producto_id, b.producto_id, a.n, b.n
HAVING count(*) >= 5
