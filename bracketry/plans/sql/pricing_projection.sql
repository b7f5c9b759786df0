-- The six pricing columns as stored.
SELECT product_code, product_name, base_price, tax_bracket_id, tax_amount, final_price FROM product
