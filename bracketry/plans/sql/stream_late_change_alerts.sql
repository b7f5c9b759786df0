-- Records landing more than an hour after they were made, once per seq.
WITH logd AS (SELECT DISTINCT * FROM change_log)
SELECT seq, product_code, op, changed_at, received_at,
       (epoch_us(received_at) - epoch_us(changed_at)) // 1000000 AS lateness_seconds
FROM logd WHERE epoch_us(received_at) - epoch_us(changed_at) > 3600000000
