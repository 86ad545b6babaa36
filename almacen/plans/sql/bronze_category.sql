-- Bronze categories: integer key, name unchanged, plus the two unknown members.
SELECT CASE WHEN regexp_full_match(product_category_id, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(product_category_id) AS BIGINT) END AS category_id, name AS category_name
FROM product_categories
UNION ALL SELECT -1, 'Categoria No Informada'
UNION ALL SELECT -2, 'Categoria No Encontrada'
