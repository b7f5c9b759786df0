-- The product table, unchanged.
SELECT * FROM product
