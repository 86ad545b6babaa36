-- Gross revenue by year and day of week.
SELECT year, day_of_week, day_name, count(*) AS lines, CAST(sum(line_total) AS DECIMAL(38,3)) AS revenue
FROM counted GROUP BY year, day_of_week, day_name
