-- Lines and amount per delivery lag in days.
SELECT CAST(CAST(strptime(delivery_date, '%Y%m%d') AS DATE) - CAST(strptime(purchase_date, '%Y%m%d') AS DATE) AS INTEGER) AS lag_days,
       count(*) AS lines, sum(amount) AS amount
FROM pos_lines GROUP BY 1
