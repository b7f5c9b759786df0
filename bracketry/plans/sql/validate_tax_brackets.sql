-- Problems of the bracket table.
WITH v AS (SELECT * FROM tax_bracket WHERE min_price IS NOT NULL AND max_price IS NOT NULL AND min_price <= max_price),
top AS (SELECT max(max_price) AS t FROM tax_bracket),
cov AS (SELECT greatest(min_price, 0) AS lo, max_price AS hi FROM v WHERE max_price >= 0),
o AS (SELECT lo, hi, coalesce(max(hi) OVER (ORDER BY lo, hi ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -0.01) AS reach FROM cov),
gaps AS (
  SELECT CAST(reach + 0.01 AS DECIMAL(10,2)) AS gap_from, CAST(lo - 0.01 AS DECIMAL(10,2)) AS gap_to FROM o WHERE lo > reach + 0.01
  UNION ALL
  SELECT CAST(coalesce((SELECT max(hi) FROM cov) + 0.01, 0) AS DECIMAL(10,2)), CAST((SELECT t FROM top) AS DECIMAL(10,2))
  WHERE coalesce((SELECT max(hi) FROM cov) + 0.01, 0) <= (SELECT t FROM top))
SELECT 'overlap' AS kind, a.tax_bracket_id AS bracket_id, b.tax_bracket_id AS other_id,
       CAST(NULL AS DECIMAL(10,2)) AS gap_from, CAST(NULL AS DECIMAL(10,2)) AS gap_to
FROM v a JOIN v b ON a.tax_bracket_id < b.tax_bracket_id AND a.min_price <= b.max_price AND b.min_price <= a.max_price
UNION ALL SELECT 'null_bound', tax_bracket_id, NULL, NULL, NULL FROM tax_bracket WHERE min_price IS NULL OR max_price IS NULL
UNION ALL SELECT 'reversed', tax_bracket_id, NULL, NULL, NULL FROM tax_bracket WHERE min_price > max_price
UNION ALL SELECT 'null_rate', tax_bracket_id, NULL, NULL, NULL FROM tax_bracket WHERE tax_rate IS NULL
UNION ALL SELECT 'gap', NULL, NULL, gap_from, gap_to FROM gaps
