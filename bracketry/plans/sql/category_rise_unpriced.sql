-- The Gelato rise without repricing.
SELECT product_code, product_name, category,
       CASE WHEN lower(rtrim(category, ' ')) = 'gelato' THEN CAST(ROUND(base_price * 1.20, 2) AS DECIMAL(10,2))
            ELSE base_price END AS base_price, tax_bracket_id, tax_amount, final_price
FROM product
