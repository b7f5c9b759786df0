-- Daily record counts by op and origin.
WITH logd AS (SELECT DISTINCT * FROM change_log)
SELECT (DATE '1970-01-01' + CAST((epoch_us(changed_at) - ((epoch_us(changed_at) % 86400000000) + 86400000000) % 86400000000) // 86400000000 AS INTEGER)) AS day, op, origin, count(*) AS records,
       sum(sets_price::INT) AS price_sets, sum(sets_name::INT) AS name_sets, count(DISTINCT product_code) AS distinct_products
FROM logd GROUP BY 1, 2, 3
