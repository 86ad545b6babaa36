-- The subcategory extract's used fields under their warehouse names, as text.
SELECT product_subcategory_id AS subcategory_id, product_category_id AS category_id, name AS subcategory_name
FROM product_subcategories
