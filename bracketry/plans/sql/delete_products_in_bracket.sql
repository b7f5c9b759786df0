-- Products without those stored in bracket 3 (NULL brackets stay).
SELECT * FROM product WHERE tax_bracket_id IS DISTINCT FROM 3
