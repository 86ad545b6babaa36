-- Catalogue products (members excluded) on no order line.
SELECT product_id, product_name FROM bronze_product p
WHERE product_id NOT IN (-1, -2)
  AND NOT EXISTS (SELECT 1 FROM bronze_order_line l WHERE l.product_id = p.product_id)
