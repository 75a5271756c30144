-- Per JST day: staging and rebuilt-fact line counts and amounts, and whether they agree.
WITH good_links AS (
  SELECT old_id, new_id, dummy FROM id_links
  WHERE old_id IS NOT NULL AND old_id <> '' AND new_id IS NOT NULL AND new_id <> '' AND dummy IS NOT NULL AND dummy <> ''
),
distinct_links AS (SELECT DISTINCT old_id, new_id, dummy FROM good_links),
greatest_links AS (
  SELECT * FROM distinct_links a
  WHERE NOT EXISTS (SELECT 1 FROM distinct_links b WHERE b.old_id = a.old_id AND b.new_id > a.new_id)
),
advanced_links AS (
  SELECT a.old_id, COALESCE(b.new_id, a.new_id) AS new_id, a.dummy
  FROM greatest_links a LEFT JOIN (SELECT DISTINCT old_id, new_id FROM greatest_links) b ON a.new_id = b.old_id
),
link_map AS (SELECT DISTINCT old_id, new_id FROM advanced_links),
remapped AS (
  SELECT p.purchase_date, p.purchase_time, p.office, COALESCE(l.new_id, p.member) AS member, p.jan_code,
         p.amount, p.quantity, p.profit, p.posnumber, p.sheetnumber, p.dummy, p.delivery_date
  FROM pos_lines p LEFT JOIN link_map l ON p.member = l.old_id
),
fact AS (
  SELECT ts AS purchase_timestamp, CAST(ts AS DATE) AS purchase_date, strftime(ts, '%H:%M:%S') AS purchase_time,
         office, member, jan_code, amount, quantity, profit, posnumber, sheetnumber, dummy
  FROM (SELECT strptime(purchase_date || purchase_time, '%Y%m%d%H%M%S') - INTERVAL 9 HOUR AS ts, * FROM remapped)
), s AS (SELECT CAST(try_strptime(purchase_date, '%Y%m%d') AS DATE) AS d, count(*) AS n, sum(amount) AS a FROM pos_lines GROUP BY 1),
f AS (SELECT CAST(purchase_timestamp + INTERVAL 9 HOUR AS DATE) AS d, count(*) AS n, sum(amount) AS a FROM fact GROUP BY 1)
SELECT COALESCE(s.d, f.d) AS jst_date, COALESCE(s.n, 0) AS staging_lines, COALESCE(s.a, 0) AS staging_amount,
       COALESCE(f.n, 0) AS fact_lines, COALESCE(f.a, 0) AS fact_amount,
       COALESCE(s.n, 0) = COALESCE(f.n, 0) AND COALESCE(s.a, 0) = COALESCE(f.a, 0) AS matches
FROM s FULL OUTER JOIN f ON s.d = f.d
