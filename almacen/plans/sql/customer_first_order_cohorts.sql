-- Buying customers and revenue per first-order cohort and month; orders without a customer belong to none.
WITH monthly AS (
  SELECT customer_id, year, month, sum(line_total) AS revenue
  FROM counted GROUP BY customer_id, year, month
), firsts AS (
  SELECT customer_id, min(CASE WHEN customer_id <> -1 THEN year * 12 + month - 1 END) AS first_index FROM monthly GROUP BY customer_id
)
SELECT CAST(floor(f.first_index / 12) AS INTEGER) AS cohort_year,
       CAST(f.first_index % 12 + 1 AS INTEGER) AS cohort_month,
       m.year, m.month,
       CAST(m.year * 12 + m.month - 1 - f.first_index AS INTEGER) AS months_since_first,
       CASE WHEN f.first_index IS NOT NULL THEN count(*) END AS customers,
       CAST(sum(m.revenue) AS DECIMAL(38,3)) AS revenue
FROM monthly m JOIN firsts f ON m.customer_id = f.customer_id
GROUP BY f.first_index, m.year, m.month
