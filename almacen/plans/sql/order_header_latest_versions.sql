-- One row per order: the latest version by modification time, then revision.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
           PARTITION BY sales_order_id
           ORDER BY try_strptime(modified_date, '%Y-%m-%d %H:%M:%S.%g') DESC NULLS LAST,
                    revision_number DESC) AS rn
  FROM order_headers
) WHERE rn = 1
