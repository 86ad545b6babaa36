-- The product extract, every field as declared.
SELECT * FROM products
