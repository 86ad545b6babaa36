-- Row counts of the tables written by the bronze layer refresh.
SELECT 'bronze_category' AS job, count(*) AS rows FROM bronze_category
UNION ALL
SELECT 'bronze_subcategory' AS job, count(*) AS rows FROM bronze_subcategory
UNION ALL
SELECT 'bronze_product' AS job, count(*) AS rows FROM bronze_product
UNION ALL
SELECT 'bronze_person' AS job, count(*) AS rows FROM bronze_person
UNION ALL
SELECT 'bronze_customer' AS job, count(*) AS rows FROM bronze_customer
UNION ALL
SELECT 'bronze_order_header' AS job, count(*) AS rows FROM bronze_order_header
UNION ALL
SELECT 'bronze_order_line' AS job, count(*) AS rows FROM bronze_order_line
