-- Fact rows whose order date is a calendar day, with calendar attributes.
SELECT f.*, c.year, c.month_name, c.month, c.quarter, c.day_of_week, c.day_name
FROM fact_sales f JOIN dim_date c ON f.order_date_key = c.date_key
