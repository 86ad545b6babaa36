-- Fact with customer and product keys naming no dimension row sent to -2.
SELECT order_id, order_line_id, quantity,
       CASE WHEN product_id IS NOT NULL
             AND NOT EXISTS (SELECT 1 FROM bronze_product p WHERE p.product_id = f.product_id)
            THEN -2 ELSE product_id END AS product_id,
       unit_price, line_total, unit_discount, status,
       CASE WHEN customer_id IS NOT NULL
             AND NOT EXISTS (SELECT 1 FROM bronze_customer c WHERE c.customer_id = f.customer_id)
            THEN -2 ELSE customer_id END AS customer_id,
       territory_id, ship_method_id, order_date_key, due_date_key, ship_date_key
FROM fact_sales f
