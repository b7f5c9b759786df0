-- One record per seq.
SELECT DISTINCT * FROM change_log
