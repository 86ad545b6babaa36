-- Products' make flag beside the production flag it gives.
SELECT product_id, make_flag, coalesce(CASE WHEN regexp_full_match(make_flag, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(make_flag) AS BIGINT) END = 1, false) AS in_production FROM products
