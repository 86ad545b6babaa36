-- Dimension customers (members excluded) on no fact row.
SELECT DISTINCT customer_id, full_name FROM dim_customer d
WHERE customer_id NOT IN (-1, -2)
  AND NOT EXISTS (SELECT 1 FROM fact_sales f WHERE f.customer_id = d.customer_id)
