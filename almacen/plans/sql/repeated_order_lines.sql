-- Raw order-line rows occurring more than once, identical in every column.
SELECT sales_order_id, sales_order_detail_id, modified_date, copies FROM (
  SELECT sales_order_id, sales_order_detail_id, carrier_tracking_number, order_qty, product_id,
         special_offer_id, unit_price, unit_price_discount, rowguid, modified_date, count(*) AS copies
  FROM order_lines
  GROUP BY sales_order_id, sales_order_detail_id, carrier_tracking_number, order_qty, product_id,
           special_offer_id, unit_price, unit_price_discount, rowguid, modified_date
) WHERE copies > 1
