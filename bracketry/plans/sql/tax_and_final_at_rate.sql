-- Tax and final price of every price at 7.5%.
SELECT product_code, base_price, CAST(ROUND(base_price * 0.0750, 2) AS DECIMAL(10,2)) AS tax_at_rate,
       CAST(ROUND(base_price + CAST(ROUND(base_price * 0.0750, 2) AS DECIMAL(10,2)), 2) AS DECIMAL(10,2)) AS final_at_rate
FROM product
