-- Customer dimension: each bronze customer with its person's type and name.
SELECT c.customer_id, c.territory_id, p.person_type, p.full_name, p.person_id
FROM bronze_customer c LEFT JOIN bronze_person p ON c.person_id = p.person_id
