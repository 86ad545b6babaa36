-- Row counts and revenue of the fact and the five marts.
SELECT 'fact_sales' AS table_name, count(*) AS rows, CAST(sum(line_total) AS DECIMAL(38,3)) AS revenue FROM fact_sales
UNION ALL SELECT 'sales_by_territory_month', count(*), CAST(sum(revenue) AS DECIMAL(38,3)) FROM sales_by_territory_month
UNION ALL SELECT 'sales_by_customer_month', count(*), CAST(sum(revenue) AS DECIMAL(38,3)) FROM sales_by_customer_month
UNION ALL SELECT 'sales_by_product_month', count(*), CAST(sum(revenue) AS DECIMAL(38,3)) FROM sales_by_product_month
UNION ALL SELECT 'sales_by_subcategory_month', count(*), CAST(sum(revenue) AS DECIMAL(38,3)) FROM sales_by_subcategory_month
UNION ALL SELECT 'sales_by_customer_category_month', count(*), CAST(sum(revenue) AS DECIMAL(38,3)) FROM sales_by_customer_category_month
