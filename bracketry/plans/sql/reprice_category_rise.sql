-- The catalogue after raising Gelato prices by 20% and repricing touched rows.
WITH r AS (
  SELECT product_code, product_name, category,
         CASE WHEN lower(rtrim(category, ' ')) = 'gelato' THEN CAST(ROUND(base_price * 1.20, 2) AS DECIMAL(10,2))
              ELSE base_price END AS base_price,
         tax_bracket_id, tax_amount, final_price, coalesce(lower(rtrim(category, ' ')) = 'gelato', false) AS touched
  FROM product),
fresh AS (
  SELECT p.*, b.tax_bracket_id AS f_id, b.tax_rate AS f_rate, b.tax_bracket_id IS NOT NULL AS f_hit,
         CAST(ROUND(p.base_price * b.tax_rate, 2) AS DECIMAL(10,2)) AS f_tax,
         CAST(ROUND(p.base_price + CAST(ROUND(p.base_price * b.tax_rate, 2) AS DECIMAL(10,2)), 2) AS DECIMAL(10,2)) AS f_final
  FROM r p LEFT JOIN tax_bracket b ON p.base_price BETWEEN b.min_price AND b.max_price)
SELECT product_code, product_name, category, base_price,
       CASE WHEN touched AND f_hit THEN f_id ELSE tax_bracket_id END AS tax_bracket_id,
       CASE WHEN touched AND f_hit THEN f_tax ELSE tax_amount END AS tax_amount,
       CASE WHEN touched AND f_hit THEN f_final ELSE final_price END AS final_price
FROM fresh
