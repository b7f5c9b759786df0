-- The twenty codes with the most records.
WITH logd AS (SELECT DISTINCT * FROM change_log), c AS (SELECT product_code, count(*) AS changes FROM logd GROUP BY product_code),
t AS (SELECT count(*) AS n FROM logd)
SELECT CAST(row_number() OVER (ORDER BY changes DESC, product_code) AS INTEGER) AS rank, product_code, changes,
       changes / (SELECT n FROM t) AS share
FROM c ORDER BY changes DESC, product_code LIMIT 20
