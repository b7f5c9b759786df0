-- Submissions whose code exists in the catalogue with other values.
WITH f AS (SELECT DISTINCT * FROM product_feed WHERE product_code IS NOT NULL)
SELECT f.submission_id, f.product_code,
       f.product_name IS DISTINCT FROM p.product_name AS name_differs,
       f.category IS DISTINCT FROM p.category AS category_differs,
       f.base_price IS DISTINCT FROM p.base_price AS price_differs,
       p.base_price AS catalog_price, f.base_price AS feed_price
FROM f JOIN product p ON f.product_code = p.product_code
WHERE f.product_name IS DISTINCT FROM p.product_name OR f.category IS DISTINCT FROM p.category
   OR f.base_price IS DISTINCT FROM p.base_price
