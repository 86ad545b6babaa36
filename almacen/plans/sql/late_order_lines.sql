-- Order lines modified more than 30 days after their order's earliest readable date.
WITH d AS (
  SELECT sales_order_id, min(CAST(try_strptime(regexp_extract(order_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T].*)?$', 1), '%Y-%m-%d') AS DATE)) AS order_date
  FROM order_headers GROUP BY sales_order_id
)
SELECT * FROM (
  SELECT l.sales_order_id, l.sales_order_detail_id, d.order_date, l.modified_date,
         CAST(CAST(l.modified_date AS DATE) - d.order_date AS INTEGER) AS days_late
  FROM order_lines l JOIN d ON l.sales_order_id = d.sales_order_id
  WHERE d.order_date IS NOT NULL
) WHERE days_late > 30
