-- Subcategory mart summed per category name.
SELECT category_name, year, month_name, month, CAST(sum(revenue) AS DECIMAL(38,3)) AS revenue
FROM sales_by_subcategory_month GROUP BY category_name, year, month_name, month
