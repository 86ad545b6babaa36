-- The customer-account extract, every field as declared.
SELECT * FROM customer_accounts
