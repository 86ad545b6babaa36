-- Product attributes with the catalogue's defaults for missing values.
SELECT product_id, coalesce(size, 'Sin Tamaño') AS size, coalesce(weight, CAST(0 AS DECIMAL(8,2))) AS weight,
       coalesce(class, 'Sin Clase') AS class, coalesce(style, 'Sin Estilo') AS style,
       coalesce(color, 'Sin Color') AS color
FROM products
