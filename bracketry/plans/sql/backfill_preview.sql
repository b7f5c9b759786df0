-- Rows a backfill would change, per (stored bracket, bracket after backfill).
WITH f AS (
  SELECT p.*, b.tax_bracket_id AS eb,
         CAST(ROUND(p.base_price * b.tax_rate, 2) AS DECIMAL(10,2)) AS et,
         CAST(ROUND(p.base_price + CAST(ROUND(p.base_price * b.tax_rate, 2) AS DECIMAL(10,2)), 2) AS DECIMAL(10,2)) AS ef
  FROM product p JOIN tax_bracket b ON p.base_price BETWEEN b.min_price AND b.max_price)
SELECT tax_bracket_id AS stored_bracket_id, eb AS new_bracket_id, count(*) AS rows_changed,
       CAST(coalesce(sum(final_price), 0) AS DECIMAL(20,2)) AS final_before,
       CAST(coalesce(sum(ef), 0) AS DECIMAL(20,2)) AS final_after
FROM f
WHERE tax_bracket_id IS DISTINCT FROM eb OR tax_amount IS DISTINCT FROM et OR final_price IS DISTINCT FROM ef
GROUP BY 1, 2
