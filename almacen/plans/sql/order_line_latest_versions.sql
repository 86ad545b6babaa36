-- One row per order-line id: the latest modified version.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY sales_order_detail_id ORDER BY modified_date DESC) AS rn
  FROM order_lines
) WHERE rn = 1
