-- Raw spellings of categories whose folded key has two or more spellings.
WITH s AS (
  SELECT 'product' AS table_name, category AS spelling, count(*) AS row_count FROM product
  WHERE category IS NOT NULL GROUP BY category
  UNION ALL
  SELECT 'price_action', category, count(*) FROM price_action WHERE category IS NOT NULL GROUP BY category),
k AS (SELECT lower(rtrim(spelling, ' ')) AS category_key, count(DISTINCT spelling) AS n FROM s GROUP BY 1)
SELECT k.category_key, s.table_name, s.spelling, s.row_count
FROM s JOIN k ON lower(rtrim(s.spelling, ' ')) = k.category_key WHERE k.n >= 2
