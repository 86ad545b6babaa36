-- Product mart summed by category and subcategory name.
SELECT category_name, subcategory_name, year, month_name, month,
       CAST(sum(revenue) AS DECIMAL(38,3)) AS revenue
FROM sales_by_product_month
GROUP BY category_name, subcategory_name, year, month_name, month
