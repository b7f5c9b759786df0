-- Products a 5% rise would move to another bracket or out of all.
WITH s AS (SELECT product_code, base_price, CAST(ROUND(base_price * 1.05, 2) AS DECIMAL(10,2)) AS new_price
           FROM product WHERE base_price IS NOT NULL)
SELECT s.product_code, s.base_price, s.new_price, c.tax_bracket_id AS current_bracket_id, n.tax_bracket_id AS new_bracket_id
FROM s LEFT JOIN tax_bracket c ON s.base_price BETWEEN c.min_price AND c.max_price
       LEFT JOIN tax_bracket n ON s.new_price BETWEEN n.min_price AND n.max_price
WHERE c.tax_bracket_id IS DISTINCT FROM n.tax_bracket_id
