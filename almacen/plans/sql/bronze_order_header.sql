-- Bronze order headers: yyyymmdd date keys, missing customer and territory -1.
SELECT order_id, status, customer_id, territory_id, ship_method_id,
       CAST(year(od) * 10000 + month(od) * 100 + day(od) AS INTEGER) AS order_date_key,
       CAST(year(dd) * 10000 + month(dd) * 100 + day(dd) AS INTEGER) AS due_date_key,
       CAST(year(sd) * 10000 + month(sd) * 100 + day(sd) AS INTEGER) AS ship_date_key
FROM (
  SELECT sales_order_id AS order_id, status,
         coalesce(customer_id, -1) AS customer_id,
         CAST(coalesce(territory_id, -1) AS INTEGER) AS territory_id,
         ship_method_id,
         CAST(try_strptime(regexp_extract(order_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T].*)?$', 1), '%Y-%m-%d') AS DATE) AS od,
         CAST(try_strptime(regexp_extract(due_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T].*)?$', 1), '%Y-%m-%d') AS DATE) AS dd,
         CAST(try_strptime(regexp_extract(ship_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T].*)?$', 1), '%Y-%m-%d') AS DATE) AS sd
  FROM order_headers
)
