-- Monthly gross revenue by the catalogue's trimmed, upper-cased product line.
WITH t AS (
  SELECT product_id, year, month, sum(line_total) AS revenue FROM counted GROUP BY product_id, year, month
)
SELECT upper(trim(p.product_line)) AS product_line, t.year, t.month,
       CAST(sum(t.revenue) AS DECIMAL(38,3)) AS revenue
FROM t JOIN products p ON t.product_id = p.product_id
GROUP BY upper(trim(p.product_line)), t.year, t.month
