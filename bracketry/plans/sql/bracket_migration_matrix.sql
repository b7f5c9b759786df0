-- Codes per (old stored bracket, new stored bracket).
SELECT b.tax_bracket_id AS old_bracket_id, a.tax_bracket_id AS new_bracket_id, count(*) AS products
FROM product_prior b JOIN product a ON a.product_code = b.product_code GROUP BY 1, 2
