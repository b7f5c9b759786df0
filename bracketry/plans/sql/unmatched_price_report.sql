-- Products whose price no bracket holds, with the reason.
SELECT p.product_code, p.base_price,
       CASE WHEN p.base_price IS NULL THEN 'null_price' WHEN p.base_price < 0 THEN 'negative'
            WHEN p.base_price > (SELECT max(max_price) FROM tax_bracket) THEN 'above_top' ELSE 'gap' END AS reason,
       p.tax_bracket_id, p.tax_amount, p.final_price
FROM product p
WHERE NOT EXISTS (SELECT 1 FROM tax_bracket b WHERE p.base_price BETWEEN b.min_price AND b.max_price)
