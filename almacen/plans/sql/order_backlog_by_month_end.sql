-- Every open order at every month's end before 2025, counted by territory.
WITH ends AS (SELECT last_day(CAST(m AS DATE)) AS day FROM range(DATE '2000-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(m)),
orders AS (
  SELECT sales_order_id AS order_id, CAST(coalesce(territory_id, -1) AS INTEGER) AS territory_id,
         CAST(try_strptime(regexp_extract(order_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T].*)?$', 1), '%Y-%m-%d') AS DATE) AS ordered,
         CAST(try_strptime(regexp_extract(ship_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T].*)?$', 1), '%Y-%m-%d') AS DATE) AS shipped
  FROM order_header_latest_versions
  WHERE status NOT IN (4, 6)
),
totals AS (
  SELECT sales_order_id AS order_id, sum(TRY_CAST(trim(replace(unit_price, ',', '.')) AS DECIMAL(8,3)) * order_qty) AS revenue
  FROM order_line_latest_versions
  GROUP BY ALL
)
SELECT territory_id, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, count(*) AS open_orders,
       CAST(sum(revenue) AS DECIMAL(38,3)) AS open_revenue, min(ordered) AS oldest_order_date
FROM orders
JOIN ends ON ordered BETWEEN DATE '2000-01-01' AND day AND (shipped IS NULL OR shipped > day)
LEFT JOIN totals USING (order_id)
GROUP BY territory_id, day
