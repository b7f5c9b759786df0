-- Each price action applied alone to the current catalogue.
WITH t AS (
  SELECT a.action_id, p.product_code, p.tax_bracket_id, p.final_price,
         CAST(ROUND(p.base_price * a.factor, 2) AS DECIMAL(10,2)) AS np
  FROM price_action a JOIN product p ON lower(rtrim(p.category, ' ')) = lower(rtrim(a.category, ' '))
  WHERE a.factor IS NOT NULL),
r AS (
  SELECT t.*, b.tax_bracket_id AS nb,
         CAST(ROUND(np + CAST(ROUND(np * b.tax_rate, 2) AS DECIMAL(10,2)), 2) AS DECIMAL(10,2)) AS nf
  FROM t LEFT JOIN tax_bracket b ON t.np BETWEEN b.min_price AND b.max_price),
g AS (
  SELECT action_id, count(*) AS touched, coalesce(sum(final_price), 0) AS fb,
         coalesce(sum(CASE WHEN nb IS NOT NULL THEN nf ELSE final_price END), 0) AS fa,
         sum(CASE WHEN (CASE WHEN nb IS NOT NULL THEN nb ELSE tax_bracket_id END) IS DISTINCT FROM tax_bracket_id
                  THEN 1 ELSE 0 END) AS moves
  FROM r GROUP BY action_id)
SELECT a.action_id, coalesce(g.touched, 0) AS touched,
       CAST(coalesce(g.fb, 0) AS DECIMAL(20,2)) AS final_before,
       CAST(coalesce(g.fa, 0) AS DECIMAL(20,2)) AS final_after,
       coalesce(g.moves, 0) AS bracket_moves
FROM price_action a LEFT JOIN g ON a.action_id = g.action_id
