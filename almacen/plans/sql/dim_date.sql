-- Calendar 2000-01-01 .. 2050-12-31, keyed by yyyymmdd.
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key,
       d AS calendar_date,
       CAST(year(d) AS INTEGER) AS year,
       ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto',
        'Septiembre', 'Octubre', 'Noviembre', 'Diciembre'][month(d)] AS month_name,
       CAST(month(d) AS INTEGER) AS month,
       ['Lunes', 'Martes', 'Miercoles', 'Jueves', 'Viernes', 'Sabado', 'Domingo'][isodow(d)] AS day_name,
       CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week,
       CAST(day(d) AS INTEGER) AS day_of_month,
       CASE WHEN d = last_day(d) THEN 'S' ELSE 'N' END AS is_month_end,
       CAST(dayofyear(d) AS INTEGER) AS day_of_year,
       CAST(weekofyear(d) AS INTEGER) AS iso_week,
       CAST(quarter(d) AS INTEGER) AS quarter
FROM (SELECT CAST(t AS DATE) AS d
      FROM generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2050-12-31', INTERVAL 1 DAY) g(t))
