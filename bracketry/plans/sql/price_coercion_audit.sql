-- List lines whose raw and cent prices fall in different brackets.
WITH s AS (SELECT *, CAST(ROUND(base_price, 2) AS DECIMAL(10,2)) AS stored_price FROM price_list WHERE base_price IS NOT NULL)
SELECT s.list_id, s.line_no, s.product_code, s.base_price, s.stored_price,
       r.tax_bracket_id AS raw_bracket_id, t.tax_bracket_id AS stored_bracket_id
FROM s LEFT JOIN tax_bracket r ON s.base_price BETWEEN r.min_price AND r.max_price
       LEFT JOIN tax_bracket t ON s.stored_price BETWEEN t.min_price AND t.max_price
WHERE r.tax_bracket_id IS DISTINCT FROM t.tax_bracket_id
