-- Daily applied updates that moved the stored bracket.
WITH logd AS (SELECT DISTINCT * FROM change_log ),
recs AS (
  SELECT product_code, CAST(-9223372036854775808 AS BIGINT) AS seq, 'S' AS op, CAST(NULL AS VARCHAR) AS origin,
         true AS sets_name, true AS sets_price, product_name, category, base_price,
         CAST(NULL AS TIMESTAMPTZ) AS changed_at, tax_bracket_id, tax_amount, final_price
  FROM product
  UNION ALL
  SELECT product_code, seq, op, origin, sets_name, sets_price, product_name, category, base_price, changed_at,
         NULL, NULL, NULL
  FROM logd),
priced AS (
  SELECT r.*, b.tax_bracket_id AS rb, CAST(ROUND(r.base_price * b.tax_rate, 2) AS DECIMAL(10,2)) AS rt, CAST(ROUND(r.base_price + CAST(ROUND(r.base_price * b.tax_rate, 2) AS DECIMAL(10,2)), 2) AS DECIMAL(10,2)) AS rf,
         coalesce(r.origin = 'user' AND (r.op = 'I' OR (r.op = 'U' AND r.sets_price)) AND b.tax_bracket_id IS NOT NULL, false) AS hit
  FROM recs r LEFT JOIN tax_bracket b ON r.base_price BETWEEN b.min_price AND b.max_price),
lv AS (
  SELECT *, coalesce(last_value(CASE WHEN op IN ('S', 'I') THEN true WHEN op = 'D' THEN false END IGNORE NULLS)
                     OVER (PARTITION BY product_code ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS live_before
  FROM priced),
ap AS (SELECT *, op = 'S' OR (op = 'I' AND NOT live_before) OR (op IN ('U', 'D') AND live_before) AS applied FROM lv),
ev AS (
  SELECT *,
    CASE WHEN applied AND (op IN ('S', 'I') OR (op = 'U' AND sets_name)) THEN {'v': product_name} END AS e_name,
    CASE WHEN applied AND op IN ('S', 'I') THEN {'v': category} END AS e_cat,
    CASE WHEN applied AND (op IN ('S', 'I') OR (op = 'U' AND sets_price)) THEN {'v': base_price} END AS e_price,
    CASE WHEN applied AND op = 'S' THEN {'b': tax_bracket_id, 't': tax_amount, 'f': final_price}
         WHEN applied AND op IN ('I', 'U') AND hit THEN {'b': rb, 't': rt, 'f': rf}
         WHEN applied AND op = 'I' THEN {'b': CAST(NULL AS INTEGER), 't': CAST(NULL AS DECIMAL(10,2)), 'f': CAST(NULL AS DECIMAL(10,2))}
    END AS e_der
  FROM ap),
bf AS (
  SELECT *,
    last_value(e_name IGNORE NULLS) OVER w AS b_name, last_value(e_cat IGNORE NULLS) OVER w AS b_cat,
    last_value(e_price IGNORE NULLS) OVER w AS b_price, last_value(e_der IGNORE NULLS) OVER w AS b_der
  FROM ev WINDOW w AS (PARTITION BY product_code ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
st AS (
  SELECT product_code, seq, op, origin, sets_price, changed_at, applied, live_before,
         CASE WHEN applied THEN op <> 'D' ELSE live_before END AS live_after,
         b_price.v AS old_price, b_der.b AS old_bracket, b_der.f AS old_final,
         coalesce(e_name, b_name).v AS a_name, coalesce(e_cat, b_cat).v AS a_cat, coalesce(e_price, b_price).v AS a_price,
         coalesce(e_der, b_der).b AS a_bracket, coalesce(e_der, b_der).t AS a_tax, coalesce(e_der, b_der).f AS a_final
  FROM bf)
SELECT (DATE '1970-01-01' + CAST((epoch_us(changed_at) - ((epoch_us(changed_at) % 86400000000) + 86400000000) % 86400000000) // 86400000000 AS INTEGER)) AS day, old_bracket AS old_bracket_id, a_bracket AS new_bracket_id, count(*) AS crossings
FROM st WHERE applied AND op = 'U' AND old_bracket IS DISTINCT FROM a_bracket
GROUP BY 1, 2, 3
