-- Records made by users, once per seq.
SELECT DISTINCT * FROM change_log WHERE origin = 'user'
