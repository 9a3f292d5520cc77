-- Uses: checked_cells
SELECT
    tabla, seq,
    map_from_entries(list((columna, value))) AS cells,
    count(violation) = 0 AS is_valid,
    CAST(count(*) FILTER (violation = 'type') AS INTEGER) AS n_unreadable
FROM checked_cells
GROUP BY ALL
