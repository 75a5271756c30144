-- Members by the month of their first purchase, and how many of them buy again in each later month.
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
lines AS (
  SELECT member, CAST(date_trunc('month', strptime(purchase_date, '%Y%m%d')) AS DATE) AS month, amount
  FROM remapped WHERE member <> '0000000000'
),
cohorts AS (SELECT member, min(month) AS cohort_month FROM lines GROUP BY member),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, l.month) AS INTEGER) AS months_since,
       any_value(s.cohort_size) AS cohort_size, count(DISTINCT l.member) AS members, sum(l.amount) AS amount
FROM lines l JOIN cohorts c USING (member) JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY 1, 2
