-- Subcategories whose category key names no bronze category.
SELECT subcategory_id, category_id, subcategory_name FROM bronze_subcategory s
WHERE NOT EXISTS (SELECT 1 FROM bronze_category c WHERE c.category_id = s.category_id)
