-- Distinct submissions passing the feed rules.
SELECT DISTINCT * FROM product_feed
WHERE product_code IS NOT NULL AND NOT regexp_matches(product_code, '^\s|\s$')
  AND base_price IS NOT NULL AND base_price >= 0
