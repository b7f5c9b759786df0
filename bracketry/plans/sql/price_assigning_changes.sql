-- Records assigning the price, once per seq.
SELECT DISTINCT * FROM change_log WHERE sets_price
