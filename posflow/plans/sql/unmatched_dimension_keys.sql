-- Sales codes without a master row, per dimension, with their lines.
SELECT 'member' AS dimension, count(DISTINCT member) AS codes, count(*) AS lines
FROM pos_lines WHERE member NOT IN (SELECT member_code FROM member_master WHERE member_code IS NOT NULL)
UNION ALL
SELECT 'product', count(DISTINCT jan_code), count(*)
FROM pos_lines WHERE jan_code NOT IN (SELECT jan_code FROM product_master WHERE jan_code IS NOT NULL)
UNION ALL
SELECT 'office', count(DISTINCT office), count(*)
FROM pos_lines WHERE office NOT IN (SELECT office_code FROM offices WHERE office_code IS NOT NULL)
