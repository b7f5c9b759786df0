-- Point lookup of PR-0000000010.
SELECT product_code, product_name, base_price, tax_bracket_id, tax_amount, final_price
FROM product WHERE product_code = 'PR-0000000010'
