-- Per JST date of the 11 days up to the run date: summed amount and line count.
WITH run AS (SELECT CAST(strptime(max(delivery_date), '%Y%m%d') AS DATE) AS as_of FROM pos_lines),
f AS (SELECT CAST(strptime(purchase_date || purchase_time, '%Y%m%d%H%M%S') AS DATE) AS jst, amount FROM pos_lines)
SELECT jst AS purchase_date, sum(amount) AS amount_daily, count(*) AS count_number
FROM f, run
WHERE jst BETWEEN as_of - 10 AND as_of
GROUP BY jst
