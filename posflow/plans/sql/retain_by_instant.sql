-- Staging lines whose UTC instant is at or after 00:00 UTC on the first of the month 27 months back.
WITH run AS (SELECT CAST(strptime(max(delivery_date), '%Y%m%d') AS DATE) AS as_of FROM pos_lines)
SELECT p.* FROM pos_lines p, run
WHERE strptime(p.purchase_date || p.purchase_time, '%Y%m%d%H%M%S') - INTERVAL 9 HOUR
      >= CAST(date_trunc('month', as_of) - INTERVAL 27 MONTH AS TIMESTAMP)
