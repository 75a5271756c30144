-- Lines and amount per store type and JST hour; repeated store codes multiply lines.
SELECT o.store_type, CAST(substr(p.purchase_time, 1, 2) AS INTEGER) AS hour, count(*) AS lines, sum(p.amount) AS amount
FROM pos_lines p LEFT JOIN offices o ON p.office = o.office_code
GROUP BY 1, 2
