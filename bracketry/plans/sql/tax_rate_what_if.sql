-- Tax totals per bracket at current rates and at rates 0.0050 higher.
WITH m AS (
  SELECT b.tax_bracket_id, b.tax_rate AS cr, CAST(b.tax_rate + 0.0050 AS DECIMAL(5,4)) AS pr, p.base_price
  FROM product p JOIN tax_bracket b ON p.base_price BETWEEN b.min_price AND b.max_price)
SELECT tax_bracket_id, any_value(cr) AS current_rate, any_value(pr) AS proposed_rate, count(*) AS products,
       CAST(coalesce(sum(CAST(ROUND(base_price * cr, 2) AS DECIMAL(10,2))), 0) AS DECIMAL(20,2)) AS current_tax_total,
       CAST(coalesce(sum(CAST(ROUND(base_price * pr, 2) AS DECIMAL(10,2))), 0) AS DECIMAL(20,2)) AS proposed_tax_total,
       CAST(coalesce(sum(CAST(ROUND(base_price * pr, 2) AS DECIMAL(10,2))), 0)
            - coalesce(sum(CAST(ROUND(base_price * cr, 2) AS DECIMAL(10,2))), 0) AS DECIMAL(20,2)) AS delta
FROM m GROUP BY tax_bracket_id
