-- Bronze order lines and the header rows they meet, per order month.
SELECT CAST(trunc(h.order_date_key / 100) AS INTEGER) AS order_month, count(*) AS lines,
       count(DISTINCT l.order_id) AS orders
FROM bronze_order_line l JOIN bronze_order_header h ON l.order_id = h.order_id
GROUP BY CAST(trunc(h.order_date_key / 100) AS INTEGER)
