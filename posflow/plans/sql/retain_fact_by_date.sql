-- Fact rows whose UTC date is on or after the first of the month 26 months back.
WITH run AS (SELECT CAST(strptime(max(delivery_date), '%Y%m%d') AS DATE) AS as_of FROM pos_lines),
t AS (SELECT strptime(purchase_date || purchase_time, '%Y%m%d%H%M%S') - INTERVAL 9 HOUR AS ts, * FROM pos_lines)
SELECT ts AS purchase_timestamp, CAST(ts AS DATE) AS purchase_date, strftime(ts, '%H:%M:%S') AS purchase_time,
       office, member, jan_code, amount, quantity, profit, posnumber, sheetnumber, dummy
FROM t, run
WHERE CAST(ts AS DATE) >= CAST(date_trunc('month', as_of) - INTERVAL 26 MONTH AS DATE)
