-- Monthly gross revenue by the bronze product's colour.
WITH t AS (
  SELECT product_id, year, month, sum(line_total) AS revenue FROM counted GROUP BY product_id, year, month
)
SELECT p.color, t.year, t.month, CAST(sum(t.revenue) AS DECIMAL(38,3)) AS revenue
FROM t JOIN bronze_product p ON t.product_id = p.product_id
GROUP BY p.color, t.year, t.month
