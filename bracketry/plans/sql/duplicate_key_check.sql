-- Groups of rows sharing a code, or with a NULL code.
SELECT 'product' AS table_name, CAST(NULL AS BIGINT) AS list_id, product_code, count(*) AS row_count,
       count(DISTINCT (product_code, product_name, category, base_price, tax_bracket_id, tax_amount, final_price)) AS distinct_rows
FROM product GROUP BY product_code HAVING count(*) > 1 OR product_code IS NULL
UNION ALL
SELECT 'product_prior', NULL, product_code, count(*),
       count(DISTINCT (product_code, product_name, category, base_price, tax_bracket_id, tax_amount, final_price))
FROM product_prior GROUP BY product_code HAVING count(*) > 1 OR product_code IS NULL
UNION ALL
SELECT 'product_feed', NULL, product_code, count(*),
       count(DISTINCT (submission_id, product_code, product_name, category, base_price, channel, submitted_at))
FROM product_feed GROUP BY product_code HAVING count(*) > 1 OR product_code IS NULL
UNION ALL
SELECT 'price_list', list_id, product_code, count(*),
       count(DISTINCT (list_id, line_no, product_code, base_price, submitted_at))
FROM price_list GROUP BY list_id, product_code HAVING count(*) > 1 OR product_code IS NULL
