-- Sales product codes that match the master only after removing trailing blanks.
SELECT p.jan_code, regexp_replace(p.jan_code, ' +$', '') AS master_code, count(*) AS lines, sum(p.amount) AS amount
FROM pos_lines p
WHERE p.jan_code NOT IN (SELECT jan_code FROM product_master WHERE jan_code IS NOT NULL)
  AND regexp_replace(p.jan_code, ' +$', '') IN (SELECT jan_code FROM product_master WHERE jan_code IS NOT NULL)
GROUP BY p.jan_code
