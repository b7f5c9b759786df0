-- Change records turning product_prior into product.
SELECT coalesce(a.product_code, b.product_code) AS product_code,
       CASE WHEN b.product_code IS NULL THEN 'I' WHEN a.product_code IS NULL THEN 'D' ELSE 'U' END AS op,
       'user' AS origin,
       CASE WHEN b.product_code IS NULL THEN true WHEN a.product_code IS NULL THEN false
            ELSE a.product_name IS DISTINCT FROM b.product_name END AS sets_name,
       CASE WHEN b.product_code IS NULL THEN true WHEN a.product_code IS NULL THEN false
            ELSE a.base_price IS DISTINCT FROM b.base_price END AS sets_price,
       CASE WHEN b.product_code IS NULL OR (a.product_code IS NOT NULL AND a.product_name IS DISTINCT FROM b.product_name)
            THEN a.product_name END AS product_name,
       CASE WHEN b.product_code IS NULL THEN a.category END AS category,
       CASE WHEN b.product_code IS NULL OR (a.product_code IS NOT NULL AND a.base_price IS DISTINCT FROM b.base_price)
            THEN a.base_price END AS base_price
FROM product_prior b FULL OUTER JOIN product a ON a.product_code = b.product_code
WHERE a.product_code IS NULL OR b.product_code IS NULL
   OR a.product_name IS DISTINCT FROM b.product_name OR a.base_price IS DISTINCT FROM b.base_price
