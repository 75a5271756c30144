-- Lines equal in every column but the delivery date that occur more than once.
SELECT purchase_date, purchase_time, office, member, jan_code, amount, quantity, profit, posnumber, sheetnumber, dummy,
       count(*) AS copies, count(DISTINCT delivery_date) AS deliveries
FROM pos_lines
GROUP BY purchase_date, purchase_time, office, member, jan_code, amount, quantity, profit, posnumber, sheetnumber, dummy
HAVING count(*) > 1
