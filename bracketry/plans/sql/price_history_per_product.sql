-- Assigned prices with the previously assigned one.
WITH logd AS (SELECT DISTINCT * FROM change_log), h AS (
  SELECT product_code, seq, changed_at, base_price,
         lag(base_price) OVER (PARTITION BY product_code ORDER BY seq) AS prev_price,
         row_number() OVER (PARTITION BY product_code ORDER BY seq) AS rn
  FROM logd WHERE sets_price)
SELECT product_code, seq, changed_at, base_price, prev_price,
       CAST(base_price - prev_price AS DECIMAL(11,2)) AS delta FROM h
