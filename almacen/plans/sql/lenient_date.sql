-- Order headers' order date text beside the date it reads as.
SELECT sales_order_id, order_date, CAST(try_strptime(regexp_extract(order_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T].*)?$', 1), '%Y-%m-%d') AS DATE) AS order_day FROM order_headers
