-- The ten products with the highest amount per store over the 11-day window.
WITH run AS (SELECT CAST(strptime(max(delivery_date), '%Y%m%d') AS DATE) AS as_of FROM pos_lines),
p AS (
  SELECT office, jan_code, sum(amount) AS amount FROM pos_lines, run
  WHERE CAST(try_strptime(purchase_date, '%Y%m%d') AS DATE) BETWEEN as_of - 10 AND as_of
  GROUP BY office, jan_code
),
r AS (SELECT *, row_number() OVER (PARTITION BY office ORDER BY amount DESC, jan_code ASC) AS rank FROM p)
SELECT office, CAST(rank AS INTEGER) AS rank, jan_code, amount FROM r WHERE rank <= 10
