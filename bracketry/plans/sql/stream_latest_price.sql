-- Per code, the price-assigning record with the highest seq (its price may be NULL).
WITH logd AS (SELECT DISTINCT * FROM change_log WHERE sets_price),
r AS (SELECT *, row_number() OVER (PARTITION BY product_code ORDER BY seq DESC) AS rn FROM logd)
SELECT product_code, seq, base_price, changed_at FROM r WHERE rn = 1
