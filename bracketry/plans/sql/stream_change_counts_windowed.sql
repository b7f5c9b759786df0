-- Hourly counts by op of records at most an hour late.
WITH logd AS (SELECT DISTINCT * FROM change_log)
SELECT make_timestamptz((epoch_us(changed_at) // 3600000000) * 3600000000) AS window_start,
       make_timestamptz((epoch_us(changed_at) // 3600000000) * 3600000000) + INTERVAL 1 HOUR AS window_end, op, count(*) AS records
FROM logd WHERE epoch_us(received_at) - epoch_us(changed_at) <= 3600000000
GROUP BY 1, 2, 3
