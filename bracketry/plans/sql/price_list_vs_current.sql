-- Each list line beside the current price.
SELECT l.list_id, l.line_no, l.product_code, p.base_price AS current_price, l.base_price AS proposed_price,
       CAST(ROUND(l.base_price, 2) AS DECIMAL(10,2)) AS stored_price,
       CAST(ROUND(l.base_price, 2) AS DECIMAL(10,2)) IS DISTINCT FROM p.base_price AS differs
FROM price_list l JOIN product p ON l.product_code = p.product_code
