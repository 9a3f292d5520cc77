-- Uses: basket_items
WITH RECURSIVE overall AS (
    SELECT count(DISTINCT pedido_id) AS n_all, greatest(5, (n_all + 999) // 1000) AS needed FROM basket_items
), occurrences(pedido_id, members) AS (
    SELECT pedido_id, [producto_id] FROM basket_items, overall
    QUALIFY count(*) OVER (PARTITION BY producto_id) >= needed
    UNION ALL
    SELECT pedido_id, list_append(members, producto_id)
    FROM occurrences JOIN basket_items USING (pedido_id), overall
    WHERE producto_id > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, producto_id) >= needed
)
SELECT
    array_to_string(members, ',') AS product_set, CAST(len(members) AS INTEGER) AS set_size,
    count(*) AS n_baskets, count(*) / n_all AS support
FROM occurrences, overall
WHERE len(members) > 1
GROUP BY members, n_all
