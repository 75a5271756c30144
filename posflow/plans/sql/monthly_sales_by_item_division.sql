-- Monthly (JST) sales by top-level item division over the wide sales table.
WITH wide AS (
WITH f AS (
  SELECT strptime(purchase_date || purchase_time, '%Y%m%d%H%M%S') - INTERVAL 9 HOUR AS ts, * FROM pos_lines
)
SELECT f.ts AS purchase_timestamp, CAST(f.ts AS DATE) AS purchase_date, strftime(f.ts, '%H:%M:%S') AS purchase_time,
       f.amount, f.quantity, f.profit, f.posnumber, f.sheetnumber,
       m.member_code, m.sex, m.birthyear, m.zip, m.belong, m.admission_date,
       p.jan_code, p.jan_name, p.check_flag,
       i.item_code, i.item_code_name, i.item_code1, i.item_code1_name, i.item_code2, i.item_code2_name,
       i.item_code3, i.item_code3_name,
       o.office_code, o.office_name, o.region_code, o.region_name, o.zone_code, o.zone_name, o.size, o.location,
       o.store_type, o.sub_type, o.pharmacy, o.alcohol,
       mk.maker_code, mk.maker_name, b.brand_code, b.brand_name,
       s.soo_code, s.soo_code_name, s.soo_code1, s.soo_code1_name, s.soo_code2, s.soo_code2_name,
       s.soo_code3, s.soo_code3_name
FROM f
LEFT JOIN member_master m ON f.member = m.member_code
LEFT JOIN product_master p ON f.jan_code = p.jan_code
LEFT JOIN item_classes i ON p.item_code = i.item_code
LEFT JOIN offices o ON f.office = o.office_code
LEFT JOIN makers mk ON p.maker_code = mk.maker_code
LEFT JOIN brands b ON p.brand_code = b.brand_code
LEFT JOIN soo_classes s ON p.soo_item = s.soo_code
)
SELECT CAST(date_trunc('month', purchase_timestamp + INTERVAL 9 HOUR) AS DATE) AS month, item_code1, item_code1_name,
       sum(amount) AS amount, sum(profit) AS profit, count(*) AS lines
FROM wide GROUP BY 1, 2, 3
