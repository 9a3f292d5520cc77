-- Uses: sales_by_category
WITH months AS (
    SELECT CAST(unnest(generate_series(min(mes), max(mes), INTERVAL 1 MONTH)) AS DATE) AS mes FROM sales_by_category
), series AS (
    SELECT categoria, mes, CAST(coalesce(ingresos, 0) AS DECIMAL(20, 2)) AS ingresos
    FROM (SELECT DISTINCT categoria, months.mes FROM sales_by_category, months)
    LEFT JOIN sales_by_category USING (categoria, mes)
)
SELECT
    *,
    lag(ingresos) OVER by_month AS previous_month,
    lag(ingresos, 12) OVER by_month AS year_ago,
    if(previous_month > 0, (ingresos - previous_month) / previous_month, NULL) AS growth,
    CAST(sum(ingresos) OVER (by_month ROWS 2 PRECEDING) AS DECIMAL(20, 2)) AS trailing_3,
    CAST(sum(ingresos) OVER (PARTITION BY categoria, year(mes) ORDER BY mes) AS DECIMAL(20, 2)) AS year_to_date
FROM series
WINDOW by_month AS (PARTITION BY categoria ORDER BY mes)
