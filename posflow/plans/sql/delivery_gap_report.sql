-- Store days of 2025-03-22 to 2025-03-31 without a sales file or without sales.
WITH stores AS (
  SELECT office_code AS office FROM offices UNION SELECT code FROM new_codes WHERE kind = 'office'
),
days AS (SELECT CAST(range AS DATE) AS day FROM range(TIMESTAMP '2025-03-22', TIMESTAMP '2025-04-01', INTERVAL 1 DAY)),
sold AS (
  SELECT office, purchase_date, count(*) AS lines
  FROM (SELECT office, purchase_date FROM pos_lines UNION ALL SELECT office, purchase_date FROM hand_lines)
  GROUP BY ALL
),
state AS (
  SELECT s.office, d.day AS business_date, coalesce(sold.lines, 0) AS lines,
         EXISTS (SELECT 1 FROM store_files f WHERE f.office = s.office AND f.business_date = strftime(d.day, '%Y%m%d')) AS came
  FROM stores s CROSS JOIN days d
  LEFT JOIN sold ON sold.office = s.office AND sold.purchase_date = strftime(d.day, '%Y%m%d')
  WHERE s.office IS NOT NULL
)
SELECT office, business_date, CASE WHEN came THEN 'quiet_day' ELSE 'missing_feed' END AS status, lines
FROM state WHERE NOT came OR lines = 0
