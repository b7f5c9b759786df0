-- Per stored bracket: the rates that explain most of its stored tax amounts, by trying all rates from 0 to 1.
WITH rows AS (
  SELECT tax_bracket_id, base_price, tax_amount, count(*) AS products FROM product
  WHERE tax_bracket_id IS NOT NULL AND base_price IS NOT NULL AND tax_amount IS NOT NULL GROUP BY ALL),
tried AS (
  SELECT tax_bracket_id, CAST(i * 0.0001 AS DECIMAL(5,4)) AS rate, sum(products) AS explained
  FROM rows, range(0, 10001) r(i)
  WHERE ROUND(base_price * CAST(i * 0.0001 AS DECIMAL(5,4)), 2) = tax_amount GROUP BY ALL),
best AS (
  SELECT tax_bracket_id, explained, min(rate) AS lowest_rate, max(rate) AS highest_rate
  FROM tried JOIN (SELECT tax_bracket_id, max(explained) AS explained FROM tried GROUP BY 1) USING (tax_bracket_id, explained)
  GROUP BY ALL)
SELECT r.tax_bracket_id, CAST(sum(products) AS BIGINT) AS products, CAST(coalesce(any_value(explained), 0) AS BIGINT) AS explained,
       any_value(lowest_rate) AS lowest_rate, any_value(highest_rate) AS highest_rate, any_value(b.tax_rate) AS listed_rate
FROM rows r LEFT JOIN best USING (tax_bracket_id) LEFT JOIN tax_bracket b ON b.tax_bracket_id = r.tax_bracket_id
GROUP BY 1
