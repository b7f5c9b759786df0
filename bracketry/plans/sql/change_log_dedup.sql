-- One record per seq, in seq order.
SELECT DISTINCT * FROM change_log ORDER BY seq
