-- Orders with a header but no lines.
SELECT sales_order_id AS order_id, count(*) AS header_rows
FROM order_headers h
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.sales_order_id = h.sales_order_id)
GROUP BY sales_order_id
