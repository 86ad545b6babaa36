-- Days from order to shipment per shipping method and order month, current versions.
SELECT ship_method_id, CAST(year(od) AS INTEGER) AS year, CAST(month(od) AS INTEGER) AS month,
       count(*) AS orders, avg(sd - od) AS average_days, CAST(max(sd - od) AS INTEGER) AS max_days
FROM (SELECT ship_method_id, CAST(try_strptime(regexp_extract(order_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T].*)?$', 1), '%Y-%m-%d') AS DATE) AS od, CAST(try_strptime(regexp_extract(ship_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T].*)?$', 1), '%Y-%m-%d') AS DATE) AS sd
      FROM order_header_latest_versions)
WHERE od IS NOT NULL AND sd IS NOT NULL AND od BETWEEN DATE '2000-01-01' AND DATE '2050-12-31'
GROUP BY ship_method_id, year(od), month(od)
