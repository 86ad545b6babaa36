-- The five products that share most orders with each product.
WITH held AS (SELECT DISTINCT sales_order_id AS o, product_id AS p FROM order_lines WHERE product_id IN (SELECT product_id FROM products)),
orders AS (SELECT p, count(*) AS n FROM held GROUP BY p),
pairs AS (SELECT a.p AS a, b.p AS b, count(*) AS n FROM held a JOIN held b ON a.o = b.o AND a.p != b.p GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY a ORDER BY n DESC, b) AS rank FROM pairs)
SELECT a AS product_id, CAST(rank AS INTEGER) AS rank, b AS companion_id, r.n AS shared_orders, r.n / x.n AS share,
       r.n / x.n / (y.n / (SELECT count(DISTINCT o) FROM held)) AS lift
FROM ranked r JOIN orders x ON x.p = a JOIN orders y ON y.p = b
WHERE rank <= 5
