WITH members AS (
    SELECT
        usuario_id, CAST(date_trunc('month', fecha_registro) AS DATE) AS cohort,
        count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM usuarios
), placed AS (
    SELECT
        *, date_diff('month', cohort, date_trunc('month', fecha_pedido)) AS months,
        min(months) OVER (PARTITION BY usuario_id) AS first_months
    FROM pedidos JOIN members USING (usuario_id)
)
SELECT
    cohort, CAST(months AS INTEGER) AS month_offset, cohort_size,
    count(DISTINCT usuario_id) AS active_users,
    count(DISTINCT usuario_id) FILTER (months = first_months) AS first_buyers,
    CAST(sum(total) AS DECIMAL(20, 2)) AS gasto_total,
    active_users / cohort_size AS active_rate
FROM placed
GROUP BY cohort, months, cohort_size
