-- Per hour, the three codes with most records.
WITH logd AS (SELECT DISTINCT * FROM change_log), c AS (
  SELECT make_timestamptz((epoch_us(changed_at) // 3600000000) * 3600000000) AS window_start, product_code, count(*) AS records FROM logd GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY records DESC, product_code) AS INTEGER) AS rank FROM c)
SELECT window_start, rank, product_code, records FROM r WHERE rank <= 3
