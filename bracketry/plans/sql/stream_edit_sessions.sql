-- Editing sessions per code, split at quiet gaps of 30 minutes or more.
WITH logd AS (SELECT DISTINCT * FROM change_log), g AS (
  SELECT product_code, changed_at, sets_price,
         CASE WHEN lag(changed_at) OVER (PARTITION BY product_code ORDER BY changed_at, seq) IS NULL
                OR changed_at - lag(changed_at) OVER (PARTITION BY product_code ORDER BY changed_at, seq) >= INTERVAL 30 MINUTE
              THEN 1 ELSE 0 END AS starts, seq
  FROM logd),
n AS (SELECT *, sum(starts) OVER (PARTITION BY product_code ORDER BY changed_at, seq) AS sid FROM g)
SELECT product_code, min(changed_at) AS session_start, max(changed_at) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS records, sum(sets_price::INT) AS price_sets
FROM n GROUP BY product_code, sid
