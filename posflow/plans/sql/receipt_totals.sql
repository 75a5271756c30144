-- Per receipt: the shared member (else NULL), lines, quantity and amount.
SELECT office, purchase_date, posnumber, sheetnumber,
       CASE WHEN count(DISTINCT member) = 1 THEN min(member) END AS member,
       count(*) AS lines, sum(quantity) AS quantity, sum(amount) AS amount
FROM pos_lines GROUP BY office, purchase_date, posnumber, sheetnumber
