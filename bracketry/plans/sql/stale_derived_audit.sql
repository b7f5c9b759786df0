-- Products whose stored derived columns differ from a fresh pricing.
WITH f AS (
  SELECT p.*, b.tax_bracket_id AS eb, CAST(ROUND(p.base_price * b.tax_rate, 2) AS DECIMAL(10,2)) AS et,
         CAST(ROUND(p.base_price + CAST(ROUND(p.base_price * b.tax_rate, 2) AS DECIMAL(10,2)), 2) AS DECIMAL(10,2)) AS ef, b.tax_bracket_id IS NOT NULL AS hit
  FROM product p LEFT JOIN tax_bracket b ON p.base_price BETWEEN b.min_price AND b.max_price)
SELECT product_code, base_price, tax_bracket_id, tax_amount, final_price,
       eb AS expected_bracket_id, et AS expected_tax, ef AS expected_final,
       CASE WHEN NOT hit THEN 'no_bracket' WHEN tax_bracket_id IS DISTINCT FROM eb THEN 'bracket' ELSE 'amount' END AS reason
FROM f
WHERE tax_bracket_id IS DISTINCT FROM eb OR tax_amount IS DISTINCT FROM et OR final_price IS DISTINCT FROM ef
