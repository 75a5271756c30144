-- Staging lines whose JST purchase date lies in the 11 days up to the run date.
WITH run AS (SELECT CAST(strptime(max(delivery_date), '%Y%m%d') AS DATE) AS as_of FROM pos_lines)
SELECT p.* FROM pos_lines p, run
WHERE CAST(try_strptime(p.purchase_date, '%Y%m%d') AS DATE) BETWEEN as_of - 10 AND as_of
