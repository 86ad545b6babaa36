-- Bronze products with their subcategory's name and category key.
SELECT p.product_id, p.subcategory_id, s.category_id, s.subcategory_name
FROM bronze_product p LEFT JOIN bronze_subcategory s ON p.subcategory_id = s.subcategory_id
