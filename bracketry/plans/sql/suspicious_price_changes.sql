-- Assigned prices at least 5 times above or below the previous one.
WITH logd AS (SELECT DISTINCT * FROM change_log), h AS (
  SELECT product_code, seq, changed_at, base_price,
         lag(base_price) OVER (PARTITION BY product_code ORDER BY seq) AS prev_price,
         row_number() OVER (PARTITION BY product_code ORDER BY seq) AS rn
  FROM logd WHERE sets_price)
SELECT seq, product_code, prev_price, base_price, CAST(base_price AS DOUBLE) / CAST(prev_price AS DOUBLE) AS ratio
FROM h WHERE base_price > 0 AND prev_price > 0 AND (base_price >= prev_price * 5 OR base_price * 5 <= prev_price)
