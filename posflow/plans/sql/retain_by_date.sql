-- Staging lines whose JST date is on or after the first of the month 26 months back.
WITH run AS (SELECT CAST(strptime(max(delivery_date), '%Y%m%d') AS DATE) AS as_of FROM pos_lines)
SELECT p.* FROM pos_lines p, run
WHERE CAST(strptime(p.purchase_date, '%Y%m%d') AS DATE) >= CAST(date_trunc('month', as_of) - INTERVAL 26 MONTH AS DATE)
