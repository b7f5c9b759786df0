-- Codes given two or more different cent prices within one list.
SELECT list_id, product_code, count(*) AS lines,
       count(DISTINCT CAST(ROUND(base_price, 2) AS DECIMAL(10,2))) AS distinct_prices,
       min(CAST(ROUND(base_price, 2) AS DECIMAL(10,2))) AS min_price,
       max(CAST(ROUND(base_price, 2) AS DECIMAL(10,2))) AS max_price
FROM price_list WHERE product_code IS NOT NULL
GROUP BY list_id, product_code
HAVING count(DISTINCT CAST(ROUND(base_price, 2) AS DECIMAL(10,2))) >= 2
