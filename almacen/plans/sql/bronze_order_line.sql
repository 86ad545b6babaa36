-- Bronze order lines: parsed decimal-comma price, gross line total, missing product -1.
SELECT order_id, order_line_id, quantity, product_id, unit_price,
       CAST(unit_price * quantity AS DECIMAL(19,3)) AS line_total,
       unit_discount, modified_date
FROM (
  SELECT sales_order_id AS order_id,
         sales_order_detail_id AS order_line_id,
         order_qty AS quantity,
         coalesce(product_id, -1) AS product_id,
         TRY_CAST(trim(replace(unit_price, ',', '.')) AS DECIMAL(8,3)) AS unit_price,
         unit_price_discount AS unit_discount,
         CAST(modified_date AS DATE) AS modified_date
  FROM order_lines
)
