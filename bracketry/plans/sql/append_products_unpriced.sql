-- Winning submissions with new codes appended unpriced.
WITH winners AS (
  SELECT product_code, product_name, category, base_price FROM (
    SELECT *, row_number() OVER (PARTITION BY product_code ORDER BY submitted_at DESC, submission_id DESC) AS rn
    FROM product_feed WHERE product_code IS NOT NULL) WHERE rn = 1)
SELECT * FROM product
UNION ALL
SELECT product_code, product_name, category, base_price, CAST(NULL AS INTEGER), CAST(NULL AS DECIMAL(10,2)),
       CAST(NULL AS DECIMAL(10,2))
FROM winners WHERE product_code NOT IN (SELECT product_code FROM product)
