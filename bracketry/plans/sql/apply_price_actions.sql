-- Bulk price actions applied one after another in action_id order, repricing touched rows.
WITH RECURSIVE
acts AS (SELECT lower(rtrim(category, ' ')) AS key, factor, row_number() OVER (PARTITION BY lower(rtrim(category, ' ')) ORDER BY action_id) AS k
         FROM price_action WHERE category IS NOT NULL AND factor IS NOT NULL),
s(product_code, k, key, base_price, hit_bracket, hit_rate, hit_price) AS (
  SELECT product_code, 0, lower(rtrim(category, ' ')), base_price, CAST(NULL AS INTEGER), CAST(NULL AS DECIMAL(5,4)), CAST(NULL AS DECIMAL(10,2))
  FROM product
  UNION ALL
  SELECT s.product_code, a.k, s.key, n.np,
         CASE WHEN b.tax_bracket_id IS NOT NULL THEN b.tax_bracket_id ELSE s.hit_bracket END,
         CASE WHEN b.tax_bracket_id IS NOT NULL THEN b.tax_rate ELSE s.hit_rate END,
         CASE WHEN b.tax_bracket_id IS NOT NULL THEN n.np ELSE s.hit_price END
  FROM s JOIN acts a ON a.key = s.key AND a.k = s.k + 1
  CROSS JOIN LATERAL (SELECT CAST(ROUND(s.base_price * a.factor, 2) AS DECIMAL(10,2)) AS np) n
  LEFT JOIN tax_bracket b ON n.np BETWEEN b.min_price AND b.max_price),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_code ORDER BY k DESC) AS rn FROM s) WHERE rn = 1)
SELECT p.product_code, p.product_name, p.category, l.base_price,
       CASE WHEN l.hit_price IS NOT NULL OR l.hit_bracket IS NOT NULL THEN l.hit_bracket ELSE p.tax_bracket_id END AS tax_bracket_id,
       CASE WHEN l.hit_bracket IS NOT NULL THEN CAST(ROUND(l.hit_price * l.hit_rate, 2) AS DECIMAL(10,2)) ELSE p.tax_amount END AS tax_amount,
       CASE WHEN l.hit_bracket IS NOT NULL THEN CAST(ROUND(l.hit_price + CAST(ROUND(l.hit_price * l.hit_rate, 2) AS DECIMAL(10,2)), 2) AS DECIMAL(10,2)) ELSE p.final_price END AS final_price
FROM product p JOIN last l ON p.product_code = l.product_code
