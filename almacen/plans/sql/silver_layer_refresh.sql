-- Row counts of the tables written by the silver layer refresh.
SELECT 'dim_date' AS job, count(*) AS rows FROM dim_date
UNION ALL
SELECT 'dim_customer' AS job, count(*) AS rows FROM dim_customer
UNION ALL
SELECT 'dim_product' AS job, count(*) AS rows FROM dim_product
UNION ALL
SELECT 'fact_sales' AS job, count(*) AS rows FROM fact_sales
