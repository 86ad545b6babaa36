-- Bronze lines whose product key names no bronze product.
SELECT order_id, order_line_id, product_id, line_total FROM bronze_order_line l
WHERE NOT EXISTS (SELECT 1 FROM bronze_product p WHERE p.product_id = l.product_id)
