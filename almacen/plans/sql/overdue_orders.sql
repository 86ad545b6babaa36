-- Current orders shipped late or unshipped past their due date as of 2025-01-01.
SELECT order_id, status, due_date, ship_date,
       CAST(coalesce(ship_date, DATE '2025-01-01') - due_date AS INTEGER) AS days_overdue
FROM (SELECT sales_order_id AS order_id, status, CAST(try_strptime(regexp_extract(due_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T].*)?$', 1), '%Y-%m-%d') AS DATE) AS due_date, CAST(try_strptime(regexp_extract(ship_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T].*)?$', 1), '%Y-%m-%d') AS DATE) AS ship_date
      FROM order_header_latest_versions)
WHERE due_date IS NOT NULL AND status NOT IN (4, 6)
  AND (ship_date > due_date OR (ship_date IS NULL AND due_date < DATE '2025-01-01'))
