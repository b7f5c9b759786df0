-- Updates with no earlier insert of their code, which the catalogue lacks, and the first insert within seven days.
WITH logd AS (SELECT DISTINCT seq, product_code, op, changed_at FROM change_log),
ins AS (SELECT product_code, seq, changed_at FROM logd WHERE op = 'I'),
early AS (
  SELECT u.seq, u.product_code, u.changed_at FROM logd u
  WHERE u.op = 'U'
    AND NOT EXISTS (SELECT 1 FROM product p WHERE p.product_code = u.product_code)
    AND NOT EXISTS (SELECT 1 FROM ins i WHERE i.product_code = u.product_code AND i.seq < u.seq))
SELECT e.seq, e.product_code, e.changed_at, min(i.seq) AS insert_seq
FROM early e LEFT JOIN ins i
  ON i.product_code = e.product_code AND i.seq > e.seq AND i.changed_at <= e.changed_at + INTERVAL 7 DAY
GROUP BY ALL
