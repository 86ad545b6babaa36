-- Fact built from the latest line versions joined to the latest header versions.
SELECT l.order_id, l.order_line_id, l.quantity, l.product_id, l.unit_price,
       CAST(l.unit_price * l.quantity AS DECIMAL(19,3)) AS line_total, l.unit_discount,
       h.status, h.customer_id, h.territory_id, h.ship_method_id,
       CAST(year(h.od) * 10000 + month(h.od) * 100 + day(h.od) AS INTEGER) AS order_date_key,
       CAST(year(h.dd) * 10000 + month(h.dd) * 100 + day(h.dd) AS INTEGER) AS due_date_key,
       CAST(year(h.sd) * 10000 + month(h.sd) * 100 + day(h.sd) AS INTEGER) AS ship_date_key
FROM (
  SELECT sales_order_id AS order_id, sales_order_detail_id AS order_line_id, order_qty AS quantity,
         coalesce(product_id, -1) AS product_id,
         TRY_CAST(trim(replace(unit_price, ',', '.')) AS DECIMAL(8,3)) AS unit_price,
         unit_price_discount AS unit_discount
  FROM order_line_latest_versions
) l
LEFT JOIN (
  SELECT sales_order_id AS order_id, status, coalesce(customer_id, -1) AS customer_id,
         CAST(coalesce(territory_id, -1) AS INTEGER) AS territory_id, ship_method_id,
         CAST(try_strptime(regexp_extract(order_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T].*)?$', 1), '%Y-%m-%d') AS DATE) AS od,
         CAST(try_strptime(regexp_extract(due_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T].*)?$', 1), '%Y-%m-%d') AS DATE) AS dd,
         CAST(try_strptime(regexp_extract(ship_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T].*)?$', 1), '%Y-%m-%d') AS DATE) AS sd
  FROM order_header_latest_versions
) h ON l.order_id = h.order_id
