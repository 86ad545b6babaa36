-- Order-line fact: each line with every header row of its order.
SELECT l.order_id, l.order_line_id, l.quantity, l.product_id, l.unit_price, l.line_total,
       l.unit_discount, h.status, h.customer_id, h.territory_id, h.ship_method_id,
       h.order_date_key, h.due_date_key, h.ship_date_key
FROM bronze_order_line l LEFT JOIN bronze_order_header h ON l.order_id = h.order_id
