-- PR-0000000010 set to 7.50 without repricing.
SELECT product_code, product_name, category,
       CASE WHEN product_code = 'PR-0000000010' THEN CAST(7.50 AS DECIMAL(10,2)) ELSE base_price END AS base_price,
       tax_bracket_id, tax_amount, final_price
FROM product
