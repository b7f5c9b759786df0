-- Products per bracket under a fresh pricing of every price, plus the unmatched group.
WITH fresh AS (
  SELECT p.*, b.tax_bracket_id AS f_id, b.tax_rate AS f_rate, b.tax_bracket_id IS NOT NULL AS f_hit,
         CAST(ROUND(p.base_price * b.tax_rate, 2) AS DECIMAL(10,2)) AS f_tax,
         CAST(ROUND(p.base_price + CAST(ROUND(p.base_price * b.tax_rate, 2) AS DECIMAL(10,2)), 2) AS DECIMAL(10,2)) AS f_final
  FROM product p LEFT JOIN tax_bracket b ON p.base_price BETWEEN b.min_price AND b.max_price)
SELECT CASE WHEN f_hit THEN f_id END AS tax_bracket_id, count(*) AS products,
       CAST(coalesce(sum(f_tax), 0) AS DECIMAL(20,2)) AS tax_total,
       CAST(coalesce(sum(f_final), 0) AS DECIMAL(20,2)) AS final_total,
       min(base_price) AS min_base_price, max(base_price) AS max_base_price
FROM fresh GROUP BY 1
