-- List 1 applied with repricing, then the earlier prices restored with repricing.
WITH l AS (SELECT product_code, min(CAST(ROUND(base_price, 2) AS DECIMAL(10,2))) AS lp
           FROM price_list WHERE list_id = 1 AND product_code IS NOT NULL AND base_price IS NOT NULL
           GROUP BY product_code HAVING count(DISTINCT CAST(ROUND(base_price, 2) AS DECIMAL(10,2))) = 1),
s0 AS (SELECT p.*, l.lp FROM product p JOIN l ON p.product_code = l.product_code),
s1 AS (SELECT s0.*, CASE WHEN b.tax_bracket_id IS NOT NULL THEN b.tax_bracket_id ELSE s0.tax_bracket_id END AS ab,
              CASE WHEN b.tax_bracket_id IS NOT NULL THEN CAST(ROUND(lp + CAST(ROUND(lp * b.tax_rate, 2) AS DECIMAL(10,2)), 2) AS DECIMAL(10,2)) ELSE s0.final_price END AS af,
              CASE WHEN b.tax_bracket_id IS NOT NULL THEN CAST(ROUND(lp * b.tax_rate, 2) AS DECIMAL(10,2)) ELSE s0.tax_amount END AS at
       FROM s0 LEFT JOIN tax_bracket b ON s0.lp BETWEEN b.min_price AND b.max_price)
SELECT s1.product_code, s1.base_price AS before_price, s1.tax_bracket_id AS before_bracket_id,
       s1.final_price AS before_final_price, s1.lp AS after_price, s1.ab AS after_bracket_id, s1.af AS after_final_price,
       s1.base_price AS restored_price,
       CASE WHEN b.tax_bracket_id IS NOT NULL THEN b.tax_bracket_id ELSE s1.ab END AS restored_bracket_id,
       CASE WHEN b.tax_bracket_id IS NOT NULL THEN CAST(ROUND(s1.base_price + CAST(ROUND(s1.base_price * b.tax_rate, 2) AS DECIMAL(10,2)), 2) AS DECIMAL(10,2)) ELSE s1.af END AS restored_final_price
FROM s1 LEFT JOIN tax_bracket b ON s1.base_price BETWEEN b.min_price AND b.max_price
