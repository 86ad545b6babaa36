-- Yearly revenue change of each category, split into units, prices and products taken up or given up.
WITH sold AS (
  SELECT p.category_name, f.product_id, f.order_date_key // 10000 AS year, sum(f.line_total) AS r, sum(f.quantity) AS q
  FROM stream_fact_sales_upsert f JOIN dim_product p ON f.product_id = p.product_id
  WHERE f.line_total IS NOT NULL AND f.order_date_key BETWEEN 20000101 AND 20241231
  GROUP BY ALL
),
years AS (
  SELECT category_name, product_id, year FROM sold UNION SELECT category_name, product_id, year + 1 FROM sold
),
moves AS (
  SELECT y.category_name, y.year, coalesce(a.r, 0) AS r1, coalesce(a.q, 0) AS q1, coalesce(b.r, 0) AS r0, coalesce(b.q, 0) AS q0
  FROM years y
  LEFT JOIN sold a ON a.category_name IS NOT DISTINCT FROM y.category_name AND a.product_id = y.product_id AND a.year = y.year
  LEFT JOIN sold b ON b.category_name IS NOT DISTINCT FROM y.category_name AND b.product_id = y.product_id AND b.year = y.year - 1
  WHERE y.year BETWEEN 2001 AND 2024
)
SELECT category_name, CAST(year AS INTEGER) AS year,
       CAST(sum(r0) AS DECIMAL(38,3)) AS previous_revenue, CAST(sum(r1) AS DECIMAL(38,3)) AS revenue,
       sum(CASE WHEN q1 > 0 AND q0 > 0 THEN (q1 - q0) * CAST(r0 AS DOUBLE) / q0 ELSE 0 END) AS volume_effect,
       sum(CASE WHEN q1 > 0 AND q0 > 0 THEN CAST(r1 AS DOUBLE) - q1 * CAST(r0 AS DOUBLE) / q0 ELSE 0 END) AS price_effect,
       CAST(sum(CASE WHEN q1 > 0 AND q0 > 0 THEN 0 ELSE r1 - r0 END) AS DECIMAL(38,3)) AS range_effect
FROM moves
GROUP BY category_name, year
