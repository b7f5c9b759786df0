-- Submissions of unknown codes whose name shares four fifths of its three-character parts with a product's, by comparing all names.
WITH plain AS (
  SELECT 'f' AS side, submission_id AS id, NULL AS code, product_name AS raw
  FROM (SELECT DISTINCT submission_id, product_code, product_name FROM product_feed) f
  WHERE product_code IS NULL OR product_code NOT IN (SELECT product_code FROM product)
  UNION ALL SELECT 'p', NULL, product_code, product_name FROM product),
named AS (SELECT side, id, code, trim(regexp_replace(lower(nfc_normalize(raw)), '\s+', ' ', 'g')) AS name FROM plain),
spelled AS (
  SELECT side, name, list_distinct([substring(name, i, 3) FOR i IN range(1, greatest(length(name) - 1, 2))]) AS parts
  FROM (SELECT DISTINCT side, name FROM named WHERE name <> '')),
pairs AS (
  SELECT f.name AS wanted, p.name AS known, len(list_intersect(f.parts, p.parts)) AS shared, len(f.parts) + len(p.parts) AS total
  FROM spelled f JOIN spelled p ON f.side = 'f' AND p.side = 'p'
    AND 5 * len(f.parts) >= 4 * len(p.parts) AND 5 * len(p.parts) >= 4 * len(f.parts)),
alike AS (SELECT wanted, known, shared / (total - shared) AS similarity FROM pairs WHERE 5 * shared >= 4 * (total - shared))
SELECT f.id AS submission_id, count(*) AS matches, arg_min(p.code, (-similarity, p.code)) AS best_code, max(similarity) AS similarity
FROM named f JOIN alike s ON f.side = 'f' AND f.name = s.wanted JOIN named p ON p.side = 'p' AND p.name = s.known
GROUP BY f.id
