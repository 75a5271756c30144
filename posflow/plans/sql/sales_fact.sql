-- The UTC sales fact: JST date and time minus 9 hours, date and time rederived in UTC.
WITH t AS (
  SELECT strptime(purchase_date || purchase_time, '%Y%m%d%H%M%S') - INTERVAL 9 HOUR AS ts, *
  FROM pos_lines
)
SELECT ts AS purchase_timestamp, CAST(ts AS DATE) AS purchase_date, strftime(ts, '%H:%M:%S') AS purchase_time,
       office, member, jan_code, amount, quantity, profit, posnumber, sheetnumber, dummy
FROM t
