-- Products priced on a bracket edge.
SELECT p.product_code, p.base_price, p.tax_bracket_id AS stored_bracket_id, b.tax_bracket_id AS expected_bracket_id,
       CASE WHEN p.base_price = b.min_price AND p.base_price = b.max_price THEN 'both'
            WHEN p.base_price = b.min_price THEN 'min' ELSE 'max' END AS edge,
       p.tax_bracket_id IS NOT DISTINCT FROM b.tax_bracket_id AS matches
FROM product p JOIN tax_bracket b ON p.base_price BETWEEN b.min_price AND b.max_price
WHERE p.base_price = b.min_price OR p.base_price = b.max_price
