-- Row counts of the tables written by the gold layer refresh.
SELECT 'sales_by_territory_month' AS job, count(*) AS rows FROM sales_by_territory_month
UNION ALL
SELECT 'sales_by_customer_month' AS job, count(*) AS rows FROM sales_by_customer_month
UNION ALL
SELECT 'sales_by_product_month' AS job, count(*) AS rows FROM sales_by_product_month
UNION ALL
SELECT 'sales_by_subcategory_month' AS job, count(*) AS rows FROM sales_by_subcategory_month
UNION ALL
SELECT 'sales_by_customer_category_month' AS job, count(*) AS rows FROM sales_by_customer_category_month
