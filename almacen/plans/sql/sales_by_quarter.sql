-- Quarterly gross revenue and lines.
SELECT year, quarter, count(*) AS lines, CAST(sum(line_total) AS DECIMAL(38,3)) AS revenue FROM counted GROUP BY year, quarter
