-- Every price times 1.20, stored as cents.
SELECT product_code, base_price, CAST(ROUND(base_price * 1.20, 2) AS DECIMAL(10,2)) AS scaled_price FROM product
