-- Bronze headers whose customer key names no bronze customer.
SELECT order_id, customer_id, order_date_key FROM bronze_order_header h
WHERE NOT EXISTS (SELECT 1 FROM bronze_customer c WHERE c.customer_id = h.customer_id)
