-- Monthly gross revenue by the order's territory.
SELECT territory_id, year, month_name, month, CAST(sum(line_total) AS DECIMAL(38,3)) AS revenue
FROM counted GROUP BY territory_id, year, month_name, month
