-- The first catalogue version from the feed, unpriced.
WITH winners AS (
  SELECT product_code, product_name, category, base_price FROM (
    SELECT *, row_number() OVER (PARTITION BY product_code ORDER BY submitted_at DESC, submission_id DESC) AS rn
    FROM product_feed WHERE product_code IS NOT NULL) WHERE rn = 1)
SELECT product_code, product_name, category, base_price, CAST(NULL AS INTEGER) AS tax_bracket_id,
       CAST(NULL AS DECIMAL(10,2)) AS tax_amount, CAST(NULL AS DECIMAL(10,2)) AS final_price
FROM winners
