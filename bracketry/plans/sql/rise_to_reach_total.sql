-- Per category: the lowest of all four-decimal factors from 1 to 2 that lifts the total of final prices by five percent.
WITH prices AS (
  SELECT lower(rtrim(category, ' ')) AS category_key, base_price, count(*) AS products, coalesce(sum(final_price), 0) AS stored
  FROM product WHERE category IS NOT NULL GROUP BY ALL),
tried AS (
  SELECT category_key, products, stored, CAST(i * 0.0001 AS DECIMAL(6,4)) AS factor,
         CAST(ROUND(base_price * CAST(i * 0.0001 AS DECIMAL(6,4)), 2) AS DECIMAL(10,2)) AS price
  FROM prices, range(10000, 20001) f(i)),
totals AS (
  SELECT category_key, factor, CAST(coalesce(sum(
           CASE WHEN b.tax_bracket_id IS NULL THEN stored
                ELSE products * (price + CAST(ROUND(price * tax_rate, 2) AS DECIMAL(10,2))) END), 0) AS DECIMAL(20,2)) AS total
  FROM tried LEFT JOIN tax_bracket b ON price BETWEEN min_price AND max_price GROUP BY ALL),
today AS (SELECT category_key, total AS total_now FROM totals WHERE factor = 1),
hits AS (SELECT category_key, min(factor) AS rise_factor, min_by(total, factor) AS total_after
         FROM totals JOIN today USING (category_key) WHERE total >= total_now * 1.05 GROUP BY 1)
SELECT category_key, CAST((SELECT sum(products) FROM prices p WHERE p.category_key = t.category_key) AS BIGINT) AS products,
       total_now, rise_factor, total_after
FROM today t LEFT JOIN hits USING (category_key)
