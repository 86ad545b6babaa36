-- Product dimension: unknown subcategories repaired, unknown categories left null.
SELECT f.product_id, f.product_name, f.list_price, f.size, f.weight, f.product_class, f.style,
       f.color, f.in_production, f.subcategory_name, c.category_name
FROM (
  SELECT p.product_id, p.product_name, p.list_price, p.size, p.weight, p.product_class, p.style,
         p.color, p.in_production,
         CASE WHEN s.found IS NULL THEN 'SubCategoria No Encontrada' ELSE s.subcategory_name END AS subcategory_name,
         CASE WHEN s.found IS NULL THEN -2 ELSE s.category_id END AS category_id
  FROM bronze_product p
  LEFT JOIN (SELECT subcategory_id, category_id, subcategory_name, true AS found FROM bronze_subcategory) s
    ON p.subcategory_id = s.subcategory_id
) f LEFT JOIN bronze_category c ON f.category_id = c.category_id
