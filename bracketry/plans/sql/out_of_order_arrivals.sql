-- Records landing after a record with a higher seq had landed.
WITH logd AS (SELECT DISTINCT * FROM change_log), m AS (
  SELECT *, max(seq) OVER (ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seq_before
  FROM logd)
SELECT seq, product_code, changed_at, received_at,
       (epoch_us(received_at) - epoch_us(changed_at)) // 1000000 AS lateness_seconds, max_seq_before
FROM m WHERE max_seq_before > seq
