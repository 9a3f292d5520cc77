-- Uses: warehouse_outcomes, stored_counts
SELECT
    tabla,
    count(seq) AS batch_rows,
    count(*) FILTER (outcome = 'orphan') AS n_orphan,
    count(*) FILTER (outcome = 'invalid') AS n_invalid,
    count(*) FILTER (outcome = 'duplicate') AS n_duplicate,
    count(*) FILTER (outcome = 'inserted') AS n_inserted,
    n_stored + n_inserted AS rows_after
FROM stored_counts LEFT JOIN warehouse_outcomes USING (tabla)
GROUP BY tabla, n_stored
