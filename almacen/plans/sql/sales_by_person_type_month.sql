-- Monthly gross revenue by the buyer's person type.
WITH t AS (
  SELECT customer_id, year, month, sum(line_total) AS revenue FROM counted GROUP BY customer_id, year, month
)
SELECT d.person_type, t.year, t.month, CAST(sum(t.revenue) AS DECIMAL(38,3)) AS revenue
FROM t JOIN dim_customer d ON t.customer_id = d.customer_id
GROUP BY d.person_type, t.year, t.month
