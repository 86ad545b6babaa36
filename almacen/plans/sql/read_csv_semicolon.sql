-- The order-line extract, every field as declared.
SELECT * FROM order_lines
