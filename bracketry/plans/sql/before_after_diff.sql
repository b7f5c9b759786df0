-- Old and new values per code between product_prior and product.
SELECT coalesce(a.product_code, b.product_code) AS product_code,
       CASE WHEN b.product_code IS NULL THEN 'inserted' WHEN a.product_code IS NULL THEN 'deleted' ELSE 'updated' END AS change_kind,
       b.product_name AS old_product_name, a.product_name AS new_product_name,
       b.category AS old_category, a.category AS new_category,
       b.base_price AS old_base_price, a.base_price AS new_base_price,
       b.tax_bracket_id AS old_tax_bracket_id, a.tax_bracket_id AS new_tax_bracket_id,
       b.tax_amount AS old_tax_amount, a.tax_amount AS new_tax_amount,
       b.final_price AS old_final_price, a.final_price AS new_final_price,
       coalesce(a.product_code IS NOT NULL AND b.product_code IS NOT NULL AND a.base_price IS DISTINCT FROM b.base_price, false) AS price_changed,
       coalesce(a.product_code IS NOT NULL AND b.product_code IS NOT NULL AND a.tax_bracket_id IS DISTINCT FROM b.tax_bracket_id, false) AS bracket_moved
FROM product_prior b FULL OUTER JOIN product a ON a.product_code = b.product_code
WHERE a.product_code IS NULL OR b.product_code IS NULL
   OR a.product_name IS DISTINCT FROM b.product_name OR a.category IS DISTINCT FROM b.category
   OR a.base_price IS DISTINCT FROM b.base_price OR a.tax_bracket_id IS DISTINCT FROM b.tax_bracket_id
   OR a.tax_amount IS DISTINCT FROM b.tax_amount OR a.final_price IS DISTINCT FROM b.final_price
