-- Customers whose person key names no bronze person.
SELECT DISTINCT customer_id, person_id FROM bronze_customer c
WHERE NOT EXISTS (SELECT 1 FROM bronze_person p WHERE p.person_id = c.person_id)
