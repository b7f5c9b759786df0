-- Last usable list price per product assigned without repricing.
WITH u AS (SELECT list_id, product_code, min(CAST(ROUND(base_price, 2) AS DECIMAL(10,2))) AS price
           FROM price_list WHERE product_code IS NOT NULL AND base_price IS NOT NULL
           GROUP BY list_id, product_code HAVING count(DISTINCT CAST(ROUND(base_price, 2) AS DECIMAL(10,2))) = 1),
w AS (SELECT product_code, arg_max(price, list_id) AS price FROM u GROUP BY product_code)
SELECT p.product_code, p.product_name, p.category, CASE WHEN w.product_code IS NOT NULL THEN w.price ELSE p.base_price END AS base_price,
       p.tax_bracket_id, p.tax_amount, p.final_price
FROM product p LEFT JOIN w ON p.product_code = w.product_code
