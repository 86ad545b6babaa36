-- Average selling price against list price per product.
SELECT p.product_id, p.list_price, s.lines, s.average_price,
       s.average_price / CAST(p.list_price AS DOUBLE) AS ratio
FROM bronze_product p
JOIN (SELECT product_id, count(*) AS lines, CAST(sum(unit_price) AS DOUBLE) / count(*) AS average_price
      FROM bronze_order_line WHERE unit_price IS NOT NULL GROUP BY product_id) s
  ON p.product_id = s.product_id
WHERE p.product_id NOT IN (-1, -2) AND p.list_price > 0
