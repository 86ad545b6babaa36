-- Products whose subcategory key names no bronze subcategory.
SELECT product_id, subcategory_id FROM bronze_product p
WHERE NOT EXISTS (SELECT 1 FROM bronze_subcategory s WHERE s.subcategory_id = p.subcategory_id)
