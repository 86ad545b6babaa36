-- Orders booked to a territory other than their customer's.
SELECT h.order_id, h.customer_id, h.territory_id AS order_territory_id, c.territory_id AS customer_territory_id
FROM bronze_order_header h JOIN bronze_customer c ON h.customer_id = c.customer_id
WHERE h.territory_id <> c.territory_id
