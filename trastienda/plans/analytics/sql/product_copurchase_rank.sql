-- Uses: basket_items
WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.producto_id, b.producto_id AS neighbour, count(*) AS weight
    FROM basket_items a JOIN basket_items b ON a.pedido_id = b.pedido_id AND a.producto_id <> b.producto_id
    GROUP BY ALL
), nodes AS MATERIALIZED (
    SELECT producto_id, count(*) AS n_neighbours, CAST(sum(weight) AS BIGINT) AS strength, count(*) OVER () AS n
    FROM links
    GROUP BY producto_id
), scores(iteration, producto_id, score) AS (
    SELECT 0, producto_id, 1 / n FROM nodes
    UNION ALL
    SELECT iteration + 1, neighbour, 0.15 / n + 0.85 * sum(score * weight / strength)
    FROM scores JOIN nodes USING (producto_id) JOIN links USING (producto_id)
    WHERE iteration < 20
    GROUP BY iteration, neighbour, n
)
SELECT producto_id, n_neighbours, strength, score FROM nodes JOIN scores USING (producto_id) WHERE iteration = 20
