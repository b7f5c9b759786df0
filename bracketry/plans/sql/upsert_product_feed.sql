-- Winning submissions merged: existing codes updated and repriced, new codes inserted and priced.
WITH winners AS (
  SELECT product_code, product_name, category, base_price FROM (
    SELECT *, row_number() OVER (PARTITION BY product_code ORDER BY submitted_at DESC, submission_id DESC) AS rn
    FROM product_feed WHERE product_code IS NOT NULL) WHERE rn = 1),
merged AS (
  SELECT p.product_code,
         CASE WHEN w.product_code IS NOT NULL THEN w.product_name ELSE p.product_name END AS product_name,
         CASE WHEN w.product_code IS NOT NULL THEN w.category ELSE p.category END AS category,
         CASE WHEN w.product_code IS NOT NULL THEN w.base_price ELSE p.base_price END AS base_price,
         p.tax_bracket_id, p.tax_amount, p.final_price, w.product_code IS NOT NULL AS touched
  FROM product p LEFT JOIN winners w ON p.product_code = w.product_code
  UNION ALL
  SELECT product_code, product_name, category, base_price, NULL, NULL, NULL, true
  FROM winners WHERE product_code NOT IN (SELECT product_code FROM product)),
fresh AS (
  SELECT p.*, b.tax_bracket_id AS f_id, b.tax_rate AS f_rate, b.tax_bracket_id IS NOT NULL AS f_hit,
         CAST(ROUND(p.base_price * b.tax_rate, 2) AS DECIMAL(10,2)) AS f_tax,
         CAST(ROUND(p.base_price + CAST(ROUND(p.base_price * b.tax_rate, 2) AS DECIMAL(10,2)), 2) AS DECIMAL(10,2)) AS f_final
  FROM merged p LEFT JOIN tax_bracket b ON p.base_price BETWEEN b.min_price AND b.max_price)
SELECT product_code, product_name, category, base_price,
       CASE WHEN touched AND f_hit THEN f_id ELSE tax_bracket_id END AS tax_bracket_id,
       CASE WHEN touched AND f_hit THEN f_tax ELSE tax_amount END AS tax_amount,
       CASE WHEN touched AND f_hit THEN f_final ELSE final_price END AS final_price
FROM fresh
