-- Monthly gross revenue per customer key, shown by name.
WITH t AS (
  SELECT customer_id, year, month_name, month, sum(line_total) AS revenue
  FROM counted GROUP BY customer_id, year, month_name, month
)
SELECT t.year, t.month_name, t.month, CAST(t.revenue AS DECIMAL(38,3)) AS revenue, d.full_name
FROM t JOIN dim_customer d ON t.customer_id = d.customer_id
