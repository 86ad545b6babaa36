-- Monthly orders, lines, revenue and average order value by territory.
SELECT territory_id, year, month, count(DISTINCT order_id) AS orders, count(*) AS lines,
       CAST(sum(line_total) AS DECIMAL(38,3)) AS revenue,
       CAST(sum(line_total) AS DOUBLE) / count(DISTINCT order_id) AS average_order_value
FROM counted GROUP BY territory_id, year, month
