-- Rows breaking each product rule.
WITH f AS (SELECT p.*, b.tax_bracket_id AS fb, b.tax_rate AS fr
           FROM product p LEFT JOIN tax_bracket b ON p.base_price BETWEEN b.min_price AND b.max_price),
n AS (SELECT *, (tax_bracket_id IS NULL)::INT + (tax_amount IS NULL)::INT + (final_price IS NULL)::INT AS nulls FROM f)
SELECT 'null_code' AS rule_name, count(*) FILTER (WHERE product_code IS NULL) AS violations FROM n
UNION ALL SELECT 'repeated_code', coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM product WHERE product_code IS NOT NULL GROUP BY product_code HAVING count(*) > 1)
UNION ALL SELECT 'null_price', count(*) FILTER (WHERE base_price IS NULL) FROM n
UNION ALL SELECT 'negative_price', count(*) FILTER (WHERE base_price < 0) FROM n
UNION ALL SELECT 'no_bracket', count(*) FILTER (WHERE base_price IS NOT NULL AND fb IS NULL) FROM n
UNION ALL SELECT 'null_rate_bracket', count(*) FILTER (WHERE fb IS NOT NULL AND fr IS NULL) FROM n
UNION ALL SELECT 'partial_derived', count(*) FILTER (WHERE nulls BETWEEN 1 AND 2
    AND NOT (tax_bracket_id IS NOT NULL AND tax_amount IS NULL AND final_price IS NULL)) FROM n
UNION ALL SELECT 'final_mismatch', count(*) FILTER (WHERE base_price IS NOT NULL AND tax_amount IS NOT NULL
    AND final_price IS NOT NULL AND final_price <> base_price + tax_amount) FROM n
