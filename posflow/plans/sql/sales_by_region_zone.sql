-- Monthly sales per region and zone with distinct store codes.
SELECT CAST(date_trunc('month', strptime(p.purchase_date, '%Y%m%d')) AS DATE) AS month, o.region_code, o.zone_code,
       sum(p.amount) AS amount, count(*) AS lines, count(DISTINCT p.office) AS stores
FROM pos_lines p LEFT JOIN offices o ON p.office = o.office_code
GROUP BY 1, 2, 3
