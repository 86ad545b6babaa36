-- The ten customers with the most gross revenue in each month.
SELECT year, month, CAST(rank AS INTEGER) AS rank, customer_id, CAST(revenue AS DECIMAL(38,3)) AS revenue
FROM (
  SELECT year, month, customer_id, revenue,
         row_number() OVER (PARTITION BY year, month ORDER BY revenue DESC, customer_id) AS rank
  FROM (SELECT customer_id, year, month, sum(line_total) AS revenue FROM counted GROUP BY customer_id, year, month)
  WHERE revenue IS NOT NULL
)
WHERE rank <= 10
