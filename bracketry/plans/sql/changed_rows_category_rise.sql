-- New images of the rows the Gelato rise touches, before repricing.
SELECT product_code, product_name, category, CAST(ROUND(base_price * 1.20, 2) AS DECIMAL(10,2)) AS base_price,
       tax_bracket_id, tax_amount, final_price
FROM product WHERE lower(rtrim(category, ' ')) = 'gelato'
