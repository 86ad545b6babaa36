-- Order headers whose order date falls outside the calendar.
SELECT * FROM (
  SELECT order_id, order_date, order_date_key,
         CASE WHEN order_date IS NULL THEN 'missing'
              WHEN order_date_key IS NULL THEN 'unreadable'
              WHEN order_date_key < 20000101 THEN 'before_calendar'
              WHEN order_date_key > 20501231 THEN 'after_calendar' END AS reason
  FROM (SELECT sales_order_id AS order_id, order_date, CAST(year(CAST(try_strptime(regexp_extract(order_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T].*)?$', 1), '%Y-%m-%d') AS DATE)) * 10000 + month(CAST(try_strptime(regexp_extract(order_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T].*)?$', 1), '%Y-%m-%d') AS DATE)) * 100 + day(CAST(try_strptime(regexp_extract(order_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T].*)?$', 1), '%Y-%m-%d') AS DATE)) AS INTEGER) AS order_date_key
        FROM order_headers)
) WHERE reason IS NOT NULL
