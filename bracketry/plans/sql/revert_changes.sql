-- Prior prices put back through the rule; rows created since removed.
WITH kept AS (
  SELECT a.product_code, a.product_name, a.category, b.base_price AS base_price,
         a.tax_bracket_id, a.tax_amount, a.final_price
  FROM product a JOIN product_prior b ON a.product_code = b.product_code
  UNION ALL
  SELECT b.product_code, b.product_name, b.category, b.base_price, NULL, NULL, NULL
  FROM product_prior b WHERE b.product_code NOT IN (SELECT product_code FROM product)),
f AS (SELECT k.*, t.tax_bracket_id AS nb, t.tax_rate AS nr FROM kept k
      LEFT JOIN tax_bracket t ON k.base_price BETWEEN t.min_price AND t.max_price)
SELECT product_code, product_name, category, base_price,
       CASE WHEN nb IS NOT NULL THEN nb ELSE tax_bracket_id END AS tax_bracket_id,
       CASE WHEN nb IS NOT NULL THEN CAST(ROUND(base_price * nr, 2) AS DECIMAL(10,2)) ELSE tax_amount END AS tax_amount,
       CASE WHEN nb IS NOT NULL THEN CAST(ROUND(base_price + CAST(ROUND(base_price * nr, 2) AS DECIMAL(10,2)), 2) AS DECIMAL(10,2)) ELSE final_price END AS final_price
FROM f
