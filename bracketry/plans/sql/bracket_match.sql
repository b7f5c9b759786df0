-- Products inner-joined to the bracket holding their price.
SELECT p.product_code, p.base_price, b.tax_bracket_id, b.min_price, b.max_price, b.tax_rate
FROM product p JOIN tax_bracket b ON p.base_price BETWEEN b.min_price AND b.max_price
