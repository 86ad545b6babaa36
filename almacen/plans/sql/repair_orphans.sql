-- Each bronze product's subcategory after the first hop, orphans sent to the -2 member.
SELECT p.product_id, p.subcategory_id,
       CASE WHEN s.found IS NULL THEN 'SubCategoria No Encontrada' ELSE s.subcategory_name END AS subcategory_name,
       CASE WHEN s.found IS NULL THEN -2 ELSE s.category_id END AS category_id
FROM bronze_product p
LEFT JOIN (SELECT subcategory_id, category_id, subcategory_name, true AS found FROM bronze_subcategory) s
  ON p.subcategory_id = s.subcategory_id
