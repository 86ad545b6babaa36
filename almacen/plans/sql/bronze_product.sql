-- Bronze products: ten fields, defaults, colour recoding, production flag, plus members.
SELECT product_id,
       name AS product_name,
       make_flag,
       list_price,
       coalesce(size, 'Sin Tamaño') AS size,
       coalesce(weight, CAST(0 AS DECIMAL(8,2))) AS weight,
       coalesce(class, 'Sin Clase') AS product_class,
       coalesce(style, 'Sin Estilo') AS style,
       coalesce(CASE WHEN regexp_full_match(product_subcategory_id, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(product_subcategory_id) AS BIGINT) END, -1) AS subcategory_id,
       coalesce(CASE upper(color) WHEN 'ROJO' THEN 'Red' WHEN 'PLATA' THEN 'Silver'
                WHEN 'AMBAR' THEN 'Yellow' ELSE color END, 'Sin Color') AS color,
       coalesce(CASE WHEN regexp_full_match(make_flag, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(make_flag) AS BIGINT) END = 1, false) AS in_production
FROM products
UNION ALL SELECT -1, 'Producto No Informado ', '0', CAST(0 AS DECIMAL(8,2)), 'Sin Tamaño',
       CAST(0 AS DECIMAL(8,2)), 'Sin Clase', 'Sin Estilo', -1, 'Sin Color', false
UNION ALL SELECT -2, 'Producto No Encontrado', '0', CAST(0 AS DECIMAL(8,2)), 'Sin Tamaño',
       CAST(0 AS DECIMAL(8,2)), 'Sin Clase', 'Sin Estilo', -2, 'Sin Color', false
