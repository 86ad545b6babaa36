-- Buying customers before 2025 with their rank in fifths by recency, frequency and revenue.
WITH customers AS (
  SELECT customer_id, CAST(DATE '2025-01-01' - max(strptime(CAST(order_date_key AS VARCHAR), '%Y%m%d')::DATE) AS INTEGER) AS recency_days,
         count(DISTINCT order_id) AS orders, CAST(coalesce(sum(line_total), 0) AS DECIMAL(38,3)) AS revenue
  FROM stream_fact_sales_upsert
  WHERE order_date_key BETWEEN 20000101 AND 20241231 AND customer_id NOT IN (-1, -2)
    AND customer_id IN (SELECT customer_id FROM customer_accounts)
  GROUP BY customer_id
)
SELECT customer_id, recency_days, orders, revenue,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INTEGER) AS revenue_score
FROM customers
