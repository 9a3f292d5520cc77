-- Uses: warehouse_outcomes, stored_counts
WITH judged AS (
    SELECT *, if(outcome = 'invalid' OR (outcome = 'orphan' AND tabla = 'productos'), seq, NULL) AS faulty_seq
    FROM warehouse_outcomes
), per_table AS (
    SELECT
        turn, tabla, n_stored,
        count(faulty_seq) AS violations,
        min(faulty_seq) AS first_seq,
        count(*) FILTER (outcome = 'inserted') AS n_inserted,
        min(if(count(faulty_seq) > 0, turn, NULL)) OVER () AS failed_turn
    FROM stored_counts LEFT JOIN judged USING (tabla)
    GROUP BY turn, tabla, n_stored
)
SELECT
    tabla,
    CASE WHEN turn > failed_turn THEN 'not_reached' WHEN turn = failed_turn THEN 'failed' ELSE 'committed' END
        AS outcome,
    violations,
    first_seq,
    n_stored + if(outcome = 'committed', n_inserted, 0) AS rows_after
FROM per_table
