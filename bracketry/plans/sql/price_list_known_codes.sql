-- Distinct list codes present in the catalogue.
SELECT DISTINCT l.product_code FROM price_list l JOIN product p ON l.product_code = p.product_code
