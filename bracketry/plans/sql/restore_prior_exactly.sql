-- Per changed product: the fewest writes through the rule that end in exactly its earlier row, from all prices that could matter.
WITH changed AS (
  SELECT coalesce(a.product_code, b.product_code) AS product_code, b.product_code IS NULL AS only_now,
         b.base_price AS p, b.tax_bracket_id AS k, b.tax_amount AS t, b.final_price AS f
  FROM product a FULL JOIN product_prior b ON a.product_code = b.product_code
  WHERE a IS DISTINCT FROM b),
candidates AS (
  SELECT product_code, p, k, t, f, c.price FROM changed,
    LATERAL (SELECT p AS price UNION SELECT CAST(f - t AS DECIMAL(10,2)) UNION SELECT min_price FROM tax_bracket) c
  WHERE NOT only_now),
tries AS (
  SELECT c.*, one.tax_bracket_id AS k1, CAST(ROUND(price * one.tax_rate, 2) AS DECIMAL(10,2)) AS t1,
         price + CAST(ROUND(price * one.tax_rate, 2) AS DECIMAL(10,2)) AS f1, own.tax_bracket_id IS NOT NULL AS repriced
  FROM candidates c LEFT JOIN tax_bracket one ON price BETWEEN one.min_price AND one.max_price
  LEFT JOIN tax_bracket own ON p BETWEEN own.min_price AND own.max_price),
ways AS (
  SELECT product_code, CASE WHEN price IS NOT DISTINCT FROM p THEN 1 ELSE 2 END AS writes, price, p FROM tries
  WHERE k1 IS NOT DISTINCT FROM k AND t1 IS NOT DISTINCT FROM t AND f1 IS NOT DISTINCT FROM f
    AND (price IS NOT DISTINCT FROM p OR NOT repriced)),
best AS (SELECT * FROM ways QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY writes, price) = 1)
SELECT product_code, CAST(CASE WHEN only_now THEN 0 ELSE writes END AS INTEGER) AS writes, b.price AS insert_price,
       CASE WHEN writes = 2 THEN b.p END AS update_price
FROM changed LEFT JOIN best b USING (product_code)
