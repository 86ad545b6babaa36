-- Missing and unreadable values of the parsed raw text fields.
SELECT 'products' AS table_name, 'product_subcategory_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE product_subcategory_id IS NULL) AS nulls,
       count(*) FILTER (WHERE product_subcategory_id IS NOT NULL AND CASE WHEN regexp_full_match(product_subcategory_id, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(product_subcategory_id) AS BIGINT) END IS NULL) AS failures
FROM products
UNION ALL
SELECT 'product_subcategories' AS table_name, 'product_category_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE product_category_id IS NULL) AS nulls,
       count(*) FILTER (WHERE product_category_id IS NOT NULL AND CASE WHEN regexp_full_match(product_category_id, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(product_category_id) AS BIGINT) END IS NULL) AS failures
FROM product_subcategories
UNION ALL
SELECT 'customer_accounts' AS table_name, 'person_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE person_id IS NULL) AS nulls,
       count(*) FILTER (WHERE person_id IS NOT NULL AND CASE WHEN regexp_full_match(person_id, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(person_id) AS BIGINT) END IS NULL) AS failures
FROM customer_accounts
UNION ALL
SELECT 'order_headers' AS table_name, 'order_date' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE order_date IS NULL) AS nulls,
       count(*) FILTER (WHERE order_date IS NOT NULL AND CAST(try_strptime(regexp_extract(order_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T].*)?$', 1), '%Y-%m-%d') AS DATE) IS NULL) AS failures
FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'due_date' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE due_date IS NULL) AS nulls,
       count(*) FILTER (WHERE due_date IS NOT NULL AND CAST(try_strptime(regexp_extract(due_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T].*)?$', 1), '%Y-%m-%d') AS DATE) IS NULL) AS failures
FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'ship_date' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE ship_date IS NULL) AS nulls,
       count(*) FILTER (WHERE ship_date IS NOT NULL AND CAST(try_strptime(regexp_extract(ship_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T].*)?$', 1), '%Y-%m-%d') AS DATE) IS NULL) AS failures
FROM order_headers
UNION ALL
SELECT 'order_lines' AS table_name, 'unit_price' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE unit_price IS NULL) AS nulls,
       count(*) FILTER (WHERE unit_price IS NOT NULL AND TRY_CAST(trim(replace(unit_price, ',', '.')) AS DECIMAL(8,3)) IS NULL) AS failures
FROM order_lines
