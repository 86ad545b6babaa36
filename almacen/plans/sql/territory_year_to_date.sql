-- Running year-to-date revenue per territory.
SELECT territory_id, year, month, revenue,
       CAST(sum(revenue) OVER (PARTITION BY territory_id, year ORDER BY month
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,3)) AS ytd_revenue
FROM sales_by_territory_month
