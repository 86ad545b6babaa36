-- Monthly gross revenue per product key, with hierarchy names.
WITH t AS (
  SELECT product_id, year, month_name, month, sum(line_total) AS revenue
  FROM counted GROUP BY product_id, year, month_name, month
)
SELECT t.year, t.month_name, t.month, CAST(t.revenue AS DECIMAL(38,3)) AS revenue,
       d.product_name, d.subcategory_name, d.category_name
FROM t JOIN dim_product d ON t.product_id = d.product_id
