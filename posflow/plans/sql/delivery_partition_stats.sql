-- Per delivery: lines, amount, business-day range and lines more than a day late.
SELECT delivery_date, count(*) AS lines, sum(amount) AS amount,
       min(purchase_date) AS min_purchase_date, max(purchase_date) AS max_purchase_date,
       count(*) FILTER (WHERE CAST(strptime(delivery_date, '%Y%m%d') AS DATE)
                              - CAST(strptime(purchase_date, '%Y%m%d') AS DATE) > 1) AS late_lines
FROM pos_lines GROUP BY delivery_date
