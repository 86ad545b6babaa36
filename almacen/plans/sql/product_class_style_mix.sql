-- Monthly gross revenue by cleaned class and style, with the share of the month's revenue.
WITH t AS (
  SELECT product_id, year, month, sum(line_total) AS revenue FROM counted GROUP BY product_id, year, month
), g AS (
  SELECT upper(trim(p.class)) AS product_class, upper(trim(p.style)) AS style, t.year, t.month,
         sum(t.revenue) AS revenue
  FROM t JOIN products p ON t.product_id = p.product_id
  GROUP BY upper(trim(p.class)), upper(trim(p.style)), t.year, t.month
), m AS (
  SELECT year, month, sum(revenue) AS revenue FROM t GROUP BY year, month
)
SELECT product_class, style, g.year, g.month, CAST(g.revenue AS DECIMAL(38,3)) AS revenue,
       CASE WHEN m.revenue = 0 THEN NULL ELSE CAST(g.revenue AS DOUBLE) / CAST(m.revenue AS DOUBLE) END AS share
FROM g JOIN m ON g.year = m.year AND g.month = m.month
