-- Calendar attributes of each readable order date.
SELECT sales_order_id, d AS order_day, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto',
        'Septiembre', 'Octubre', 'Noviembre', 'Diciembre'][month(d)] AS month_name,
       CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week,
       ['Lunes', 'Martes', 'Miercoles', 'Jueves', 'Viernes', 'Sabado', 'Domingo'][isodow(d)] AS day_name,
       CAST(day(d) AS INTEGER) AS day_of_month, CAST(dayofyear(d) AS INTEGER) AS day_of_year,
       CAST(weekofyear(d) AS INTEGER) AS iso_week, CAST(quarter(d) AS INTEGER) AS quarter,
       CASE WHEN d = last_day(d) THEN 'S' ELSE 'N' END AS is_month_end
FROM (SELECT sales_order_id, CAST(try_strptime(regexp_extract(order_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T].*)?$', 1), '%Y-%m-%d') AS DATE) AS d FROM order_headers)
WHERE d IS NOT NULL
