-- Monthly units and lines per product key.
SELECT product_id, year, month, CAST(sum(quantity) AS BIGINT) AS units, count(*) AS lines
FROM counted GROUP BY product_id, year, month
