-- Per pair of products: receipts with both, with the first and with the second.
WITH bought AS (SELECT DISTINCT office, purchase_date, posnumber, sheetnumber, jan_code FROM pos_lines WHERE quantity > 0),
each AS (SELECT jan_code, count(*) AS n FROM bought GROUP BY jan_code),
pairs AS (
  SELECT a.jan_code AS product_a, b.jan_code AS product_b, count(*) AS receipts
  FROM bought a JOIN bought b USING (office, purchase_date, posnumber, sheetnumber)
  WHERE a.jan_code < b.jan_code GROUP BY ALL
)
SELECT product_a, product_b, receipts, x.n AS receipts_a, y.n AS receipts_b
FROM pairs JOIN each x ON x.jan_code = product_a JOIN each y ON y.jan_code = product_b
