-- Bronze order lines whose order has no header row.
SELECT * FROM bronze_order_line l
WHERE NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.sales_order_id = l.order_id)
