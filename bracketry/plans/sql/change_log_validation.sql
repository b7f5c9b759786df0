-- Records fit for replay, one per seq.
WITH logd AS (SELECT DISTINCT * FROM change_log), c AS (SELECT seq FROM logd GROUP BY seq HAVING count(*) > 1)
SELECT * FROM logd
WHERE seq NOT IN (SELECT seq FROM c)
  AND op IN ('I', 'U', 'D') AND origin IN ('user', 'rule')
  AND NOT (op = 'I' AND NOT sets_price)
  AND NOT (op = 'D' AND (sets_name OR sets_price OR product_name IS NOT NULL OR category IS NOT NULL OR base_price IS NOT NULL))
  AND NOT ((product_name IS NOT NULL AND NOT sets_name) OR (base_price IS NOT NULL AND NOT sets_price))
  AND NOT (op = 'U' AND category IS NOT NULL)
