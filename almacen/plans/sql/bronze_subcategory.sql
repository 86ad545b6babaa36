-- Bronze subcategories: integer keys, missing or unreadable category key -1, plus members.
SELECT CASE WHEN regexp_full_match(product_subcategory_id, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(product_subcategory_id) AS BIGINT) END AS subcategory_id,
       coalesce(CASE WHEN regexp_full_match(product_category_id, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(product_category_id) AS BIGINT) END, -1) AS category_id,
       name AS subcategory_name
FROM product_subcategories
UNION ALL SELECT -1, -1, 'SubCategoria No Informada'
UNION ALL SELECT -2, -2, 'SubCategoria No Encontrada'
