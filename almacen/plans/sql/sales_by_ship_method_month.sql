-- Monthly gross revenue and distinct orders by shipping method.
SELECT ship_method_id, year, month, count(DISTINCT order_id) AS orders, CAST(sum(line_total) AS DECIMAL(38,3)) AS revenue
FROM counted GROUP BY ship_method_id, year, month
