-- Fact lines and revenue per reason they miss the marts.
SELECT reason, count(*) AS lines, CAST(sum(line_total) AS DECIMAL(38,3)) AS revenue FROM (
  SELECT line_total,
         CASE WHEN line_total IS NULL THEN 'no_amount'
              WHEN customer_id IS NULL THEN 'no_header'
              WHEN order_date_key IS NULL THEN 'order_date_missing'
              WHEN order_date_key < 20000101 OR order_date_key > 20501231 THEN 'order_date_out_of_calendar'
              WHEN NOT EXISTS (SELECT 1 FROM bronze_product p WHERE p.product_id = f.product_id) THEN 'unknown_product'
              WHEN NOT EXISTS (SELECT 1 FROM bronze_customer c WHERE c.customer_id = f.customer_id) THEN 'unknown_customer'
              ELSE 'counted' END AS reason
  FROM fact_sales f
) GROUP BY reason
