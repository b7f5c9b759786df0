-- Each price list applied alone to the current catalogue: rows touched, bracket moves, final-price totals.
WITH u AS (SELECT list_id, product_code, min(CAST(ROUND(base_price, 2) AS DECIMAL(10,2))) AS np
           FROM price_list WHERE product_code IS NOT NULL AND base_price IS NOT NULL
           GROUP BY list_id, product_code HAVING count(DISTINCT CAST(ROUND(base_price, 2) AS DECIMAL(10,2))) = 1),
t AS (SELECT u.list_id, u.np, p.tax_bracket_id, p.final_price, b.tax_bracket_id AS nb,
             CAST(ROUND(u.np + CAST(ROUND(u.np * b.tax_rate, 2) AS DECIMAL(10,2)), 2) AS DECIMAL(10,2)) AS nf
      FROM u JOIN product p ON u.product_code = p.product_code
      LEFT JOIN tax_bracket b ON u.np BETWEEN b.min_price AND b.max_price)
SELECT list_id, count(*) AS touched,
       sum(CASE WHEN (CASE WHEN nb IS NOT NULL THEN nb ELSE tax_bracket_id END) IS DISTINCT FROM tax_bracket_id THEN 1 ELSE 0 END) AS bracket_moves,
       CAST(coalesce(sum(final_price), 0) AS DECIMAL(20,2)) AS final_before,
       CAST(coalesce(sum(CASE WHEN nb IS NOT NULL THEN nf ELSE final_price END), 0) AS DECIMAL(20,2)) AS final_after
FROM t GROUP BY list_id
