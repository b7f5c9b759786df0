-- Gelato products' pricing columns, sorted by code.
SELECT product_code, product_name, base_price, tax_bracket_id, tax_amount, final_price
FROM product WHERE lower(rtrim(category, ' ')) = 'gelato' ORDER BY product_code
