-- The fact at every moment a line or its order's header changed; a period starts where it differs from the one before.
WITH l AS (SELECT DISTINCT * FROM order_lines),
h AS (
  SELECT DISTINCT *, coalesce(try_strptime(modified_date, '%Y-%m-%d %H:%M:%S.%g'), TIMESTAMP '0001-01-01') AS ts
  FROM order_headers
),
moments AS (
  SELECT sales_order_detail_id AS id, modified_date AS ts FROM l
  UNION
  SELECT l.sales_order_detail_id, h.ts FROM l JOIN h USING (sales_order_id) WHERE h.ts > l.modified_date
),
lines_then AS (
  SELECT m.id, m.ts, arg_max(l, l.modified_date) AS l
  FROM moments m JOIN l ON l.sales_order_detail_id = m.id AND l.modified_date <= m.ts
  GROUP BY ALL
),
facts AS (
  SELECT t.l.sales_order_id AS order_id, t.id AS order_line_id, t.l.order_qty AS quantity, coalesce(t.l.product_id, -1) AS product_id,
         TRY_CAST(trim(replace(t.l.unit_price, ',', '.')) AS DECIMAL(8,3)) AS unit_price,
         CAST(TRY_CAST(trim(replace(t.l.unit_price, ',', '.')) AS DECIMAL(8,3)) * t.l.order_qty AS DECIMAL(19,3)) AS line_total,
         t.l.unit_price_discount AS unit_discount, k.h.status AS status,
         CASE WHEN k.h IS NOT NULL THEN coalesce(k.h.customer_id, -1) END AS customer_id,
         CASE WHEN k.h IS NOT NULL THEN CAST(coalesce(k.h.territory_id, -1) AS INTEGER) END AS territory_id,
         k.h.ship_method_id AS ship_method_id, k.od AS order_date_key, k.dd AS due_date_key, k.sd AS ship_date_key, t.ts AS valid_from
  FROM lines_then t
  LEFT JOIN (
    SELECT *, CAST(strftime(CAST(try_strptime(regexp_extract(h.order_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T].*)?$', 1), '%Y-%m-%d') AS DATE), '%Y%m%d') AS INTEGER) AS od,
              CAST(strftime(CAST(try_strptime(regexp_extract(h.due_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T].*)?$', 1), '%Y-%m-%d') AS DATE), '%Y%m%d') AS INTEGER) AS dd,
              CAST(strftime(CAST(try_strptime(regexp_extract(h.ship_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T].*)?$', 1), '%Y-%m-%d') AS DATE), '%Y%m%d') AS INTEGER) AS sd
    FROM (
      SELECT m.id, m.ts, arg_max(h, (h.ts, h.revision_number)) AS h
      FROM lines_then m JOIN h ON h.sales_order_id = m.l.sales_order_id AND h.ts <= m.ts
      GROUP BY ALL
    )
  ) k ON k.id = t.id AND k.ts = t.ts
),
marked AS (
  SELECT *, md5(CAST(struct_pack(order_id, quantity, product_id, unit_price, unit_discount, status, customer_id, territory_id,
                                 ship_method_id, order_date_key, due_date_key, ship_date_key) AS VARCHAR)) AS value
  FROM facts
),
starts AS (
  SELECT *, lag(value) OVER (PARTITION BY order_line_id ORDER BY valid_from) AS earlier FROM marked
)
SELECT * EXCLUDE (value, earlier), lead(valid_from) OVER (PARTITION BY order_line_id ORDER BY valid_from) AS valid_to
FROM starts
WHERE earlier IS NULL OR value != earlier
