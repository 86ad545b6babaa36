-- Monthly gross revenue and lines by order status.
SELECT status, year, month, count(*) AS lines, CAST(sum(line_total) AS DECIMAL(38,3)) AS revenue FROM counted GROUP BY status, year, month
