-- Monthly gross revenue by the customer's territory.
WITH t AS (
  SELECT customer_id, year, month, sum(line_total) AS revenue FROM counted GROUP BY customer_id, year, month
)
SELECT c.territory_id, t.year, t.month, CAST(sum(t.revenue) AS DECIMAL(38,3)) AS revenue
FROM t JOIN bronze_customer c ON t.customer_id = c.customer_id
GROUP BY c.territory_id, t.year, t.month
