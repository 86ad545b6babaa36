-- Each territory month beside the previous calendar month.
SELECT m.territory_id, m.year, m.month, m.revenue, p.revenue AS previous_revenue,
       CAST(m.revenue - p.revenue AS DECIMAL(38,3)) AS change
FROM sales_by_territory_month m
LEFT JOIN sales_by_territory_month p
  ON p.territory_id = m.territory_id AND p.year * 12 + p.month = m.year * 12 + m.month - 1
