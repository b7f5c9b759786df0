-- List lines with a NULL or unknown code.
SELECT list_id, line_no, product_code, base_price FROM price_list l
WHERE product_code IS NULL OR NOT EXISTS (SELECT 1 FROM product p WHERE p.product_code = l.product_code)
