-- Every product with the most frequent spelling of its category; ties go to the first spelling in binary order.
WITH counts AS (
  SELECT lower(rtrim(category, ' ')) AS key, rtrim(category, ' ') AS spelling, count(*) AS n
  FROM product WHERE category IS NOT NULL GROUP BY ALL),
chosen AS (SELECT key, spelling FROM counts QUALIFY row_number() OVER (PARTITION BY key ORDER BY n DESC, spelling) = 1)
SELECT product_code, product_name, spelling AS category, base_price, tax_bracket_id, tax_amount, final_price
FROM product LEFT JOIN chosen ON lower(rtrim(category, ' ')) = key
