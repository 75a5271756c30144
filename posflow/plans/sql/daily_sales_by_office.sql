-- Per JST day and store in the 11-day window: amount, lines and distinct receipts.
WITH run AS (SELECT CAST(strptime(max(delivery_date), '%Y%m%d') AS DATE) AS as_of FROM pos_lines),
w AS (SELECT CAST(try_strptime(purchase_date, '%Y%m%d') AS DATE) AS d, * FROM pos_lines)
SELECT d AS purchase_date, office, sum(amount) AS amount, count(*) AS lines,
       count(DISTINCT [posnumber, sheetnumber]) AS receipts
FROM w, run WHERE d BETWEEN as_of - 10 AND as_of
GROUP BY d, office
