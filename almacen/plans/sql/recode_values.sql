-- Products' colour beside its recoded value.
SELECT product_id, color,
       CASE upper(color) WHEN 'ROJO' THEN 'Red' WHEN 'PLATA' THEN 'Silver' WHEN 'AMBAR' THEN 'Yellow' ELSE color END
         AS recoded_color
FROM products
