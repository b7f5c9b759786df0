-- All lists applied in list order with repricing.
WITH u AS (SELECT list_id, product_code, min(CAST(ROUND(base_price, 2) AS DECIMAL(10,2))) AS price
           FROM price_list WHERE product_code IS NOT NULL AND base_price IS NOT NULL
           GROUP BY list_id, product_code HAVING count(DISTINCT CAST(ROUND(base_price, 2) AS DECIMAL(10,2))) = 1),
r AS (SELECT u.*, b.tax_bracket_id AS nb, CAST(ROUND(u.price * b.tax_rate, 2) AS DECIMAL(10,2)) AS nt, CAST(ROUND(u.price + CAST(ROUND(u.price * b.tax_rate, 2) AS DECIMAL(10,2)), 2) AS DECIMAL(10,2)) AS nf
      FROM u LEFT JOIN tax_bracket b ON u.price BETWEEN b.min_price AND b.max_price),
lastp AS (SELECT product_code, arg_max(price, list_id) AS price FROM r GROUP BY product_code),
lasth AS (SELECT product_code, arg_max({'b': nb, 't': nt, 'f': nf}, list_id) AS h FROM r WHERE nb IS NOT NULL GROUP BY product_code)
SELECT p.product_code, p.product_name, p.category,
       CASE WHEN lp.product_code IS NOT NULL THEN lp.price ELSE p.base_price END AS base_price,
       CASE WHEN lh.product_code IS NOT NULL THEN lh.h.b ELSE p.tax_bracket_id END AS tax_bracket_id,
       CASE WHEN lh.product_code IS NOT NULL THEN lh.h.t ELSE p.tax_amount END AS tax_amount,
       CASE WHEN lh.product_code IS NOT NULL THEN lh.h.f ELSE p.final_price END AS final_price
FROM product p LEFT JOIN lastp lp ON p.product_code = lp.product_code
LEFT JOIN lasth lh ON p.product_code = lh.product_code
