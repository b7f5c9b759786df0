-- Winning submissions with new codes inserted and priced.
WITH winners AS (
  SELECT product_code, product_name, category, base_price FROM (
    SELECT *, row_number() OVER (PARTITION BY product_code ORDER BY submitted_at DESC, submission_id DESC) AS rn
    FROM product_feed WHERE product_code IS NOT NULL) WHERE rn = 1),
w AS (SELECT *, CAST(NULL AS INTEGER) AS tax_bracket_id, CAST(NULL AS DECIMAL(10,2)) AS tax_amount,
             CAST(NULL AS DECIMAL(10,2)) AS final_price FROM winners
      WHERE product_code NOT IN (SELECT product_code FROM product)),
fresh AS (
  SELECT p.*, b.tax_bracket_id AS f_id, b.tax_rate AS f_rate, b.tax_bracket_id IS NOT NULL AS f_hit,
         CAST(ROUND(p.base_price * b.tax_rate, 2) AS DECIMAL(10,2)) AS f_tax,
         CAST(ROUND(p.base_price + CAST(ROUND(p.base_price * b.tax_rate, 2) AS DECIMAL(10,2)), 2) AS DECIMAL(10,2)) AS f_final
  FROM w p LEFT JOIN tax_bracket b ON p.base_price BETWEEN b.min_price AND b.max_price)
SELECT * FROM product
UNION ALL
SELECT product_code, product_name, category, base_price,
       CASE WHEN f_hit THEN f_id ELSE tax_bracket_id END AS tax_bracket_id,
       CASE WHEN f_hit THEN f_tax ELSE tax_amount END AS tax_amount,
       CASE WHEN f_hit THEN f_final ELSE final_price END AS final_price FROM fresh
