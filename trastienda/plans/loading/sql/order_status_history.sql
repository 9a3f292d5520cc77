WITH marked AS (
    SELECT *, estado IS DISTINCT FROM lag(estado) OVER (PARTITION BY pedido_id ORDER BY extraido_en, seq) AS starts
    FROM pedidos_lote
    WHERE pedido_id IS NOT NULL AND estado <> ''
), numbered AS (
    SELECT *, CAST(count_if(starts) OVER (PARTITION BY pedido_id ORDER BY extraido_en, seq) AS INTEGER) AS period_no
    FROM marked
)
SELECT
    pedido_id, period_no, estado,
    min(extraido_en) AS valid_from,
    lead(min(extraido_en)) OVER (PARTITION BY pedido_id ORDER BY period_no) AS valid_to,
    count(*) AS n_fetches
FROM numbered
GROUP BY pedido_id, period_no, estado
