-- Gross revenue per product, customer and month.
SELECT product_id, customer_id, year, month_name, month, CAST(sum(line_total) AS DECIMAL(38,3)) AS revenue
FROM counted GROUP BY product_id, customer_id, year, month_name, month
