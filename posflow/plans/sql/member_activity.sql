-- Per identified member: first and last JST day, receipts, lines and spend.
SELECT member,
       CAST(min(try_strptime(purchase_date, '%Y%m%d')) AS DATE) AS first_date,
       CAST(max(try_strptime(purchase_date, '%Y%m%d')) AS DATE) AS last_date,
       count(DISTINCT [office, purchase_date, posnumber, sheetnumber]) AS receipts,
       count(*) AS lines, sum(amount) AS amount
FROM pos_lines WHERE member <> '0000000000' GROUP BY member
