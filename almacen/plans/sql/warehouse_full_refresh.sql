-- Row counts of the tables written by the full warehouse refresh.
SELECT 'bronze_category' AS job, 'bronze' AS layer, count(*) AS rows FROM bronze_category
UNION ALL
SELECT 'bronze_subcategory' AS job, 'bronze' AS layer, count(*) AS rows FROM bronze_subcategory
UNION ALL
SELECT 'bronze_product' AS job, 'bronze' AS layer, count(*) AS rows FROM bronze_product
UNION ALL
SELECT 'bronze_person' AS job, 'bronze' AS layer, count(*) AS rows FROM bronze_person
UNION ALL
SELECT 'bronze_customer' AS job, 'bronze' AS layer, count(*) AS rows FROM bronze_customer
UNION ALL
SELECT 'bronze_order_header' AS job, 'bronze' AS layer, count(*) AS rows FROM bronze_order_header
UNION ALL
SELECT 'bronze_order_line' AS job, 'bronze' AS layer, count(*) AS rows FROM bronze_order_line
UNION ALL
SELECT 'dim_date' AS job, 'silver' AS layer, count(*) AS rows FROM dim_date
UNION ALL
SELECT 'dim_customer' AS job, 'silver' AS layer, count(*) AS rows FROM dim_customer
UNION ALL
SELECT 'dim_product' AS job, 'silver' AS layer, count(*) AS rows FROM dim_product
UNION ALL
SELECT 'fact_sales' AS job, 'silver' AS layer, count(*) AS rows FROM fact_sales
UNION ALL
SELECT 'sales_by_territory_month' AS job, 'gold' AS layer, count(*) AS rows FROM sales_by_territory_month
UNION ALL
SELECT 'sales_by_customer_month' AS job, 'gold' AS layer, count(*) AS rows FROM sales_by_customer_month
UNION ALL
SELECT 'sales_by_product_month' AS job, 'gold' AS layer, count(*) AS rows FROM sales_by_product_month
UNION ALL
SELECT 'sales_by_subcategory_month' AS job, 'gold' AS layer, count(*) AS rows FROM sales_by_subcategory_month
UNION ALL
SELECT 'sales_by_customer_category_month' AS job, 'gold' AS layer, count(*) AS rows FROM sales_by_customer_category_month
