-- Marketing mart: sums per product, customer and month paired with both dimensions,
-- then summed per customer name, category name and month.
WITH t AS (
  SELECT product_id, customer_id, year, month_name, month, sum(line_total) AS revenue
  FROM counted GROUP BY product_id, customer_id, year, month_name, month
)
SELECT c.full_name, p.category_name, t.year, t.month_name, t.month,
       CAST(sum(t.revenue) AS DECIMAL(38,3)) AS revenue
FROM t JOIN dim_product p ON t.product_id = p.product_id
       JOIN dim_customer c ON t.customer_id = c.customer_id
GROUP BY c.full_name, p.category_name, t.year, t.month_name, t.month
