-- Nearest-rank percentiles of base price per folded category.
WITH v AS (SELECT lower(rtrim(category, ' ')) AS k, base_price FROM product WHERE base_price IS NOT NULL),
r AS (SELECT k, base_price, row_number() OVER (PARTITION BY k ORDER BY base_price) AS rn,
             count(*) OVER (PARTITION BY k) AS n FROM v)
SELECT k AS category_key, max(n) AS priced,
       min(CASE WHEN rn * 100 >= n * 25 THEN base_price END) AS p25,
       min(CASE WHEN rn * 100 >= n * 50 THEN base_price END) AS p50,
       min(CASE WHEN rn * 100 >= n * 75 THEN base_price END) AS p75,
       min(CASE WHEN rn * 100 >= n * 90 THEN base_price END) AS p90
FROM r GROUP BY k
