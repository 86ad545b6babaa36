-- Keys held by more than one row in the bronze dimension tables.
SELECT 'bronze_category' AS table_name, CAST(category_id AS BIGINT) AS key_value, count(*) AS copies FROM bronze_category WHERE category_id IS NOT NULL GROUP BY category_id HAVING count(*) > 1
UNION ALL
SELECT 'bronze_subcategory' AS table_name, CAST(subcategory_id AS BIGINT) AS key_value, count(*) AS copies FROM bronze_subcategory WHERE subcategory_id IS NOT NULL GROUP BY subcategory_id HAVING count(*) > 1
UNION ALL
SELECT 'bronze_product' AS table_name, CAST(product_id AS BIGINT) AS key_value, count(*) AS copies FROM bronze_product WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'bronze_person' AS table_name, CAST(person_id AS BIGINT) AS key_value, count(*) AS copies FROM bronze_person WHERE person_id IS NOT NULL GROUP BY person_id HAVING count(*) > 1
UNION ALL
SELECT 'bronze_customer' AS table_name, CAST(customer_id AS BIGINT) AS key_value, count(*) AS copies FROM bronze_customer WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
