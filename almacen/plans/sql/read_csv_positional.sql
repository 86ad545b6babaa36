-- The category extract's two leading fields, as text.
SELECT product_category_id, name FROM product_categories
