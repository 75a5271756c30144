-- The JST run date: the newest delivery date in the sales staging.
SELECT CAST(strptime(max(delivery_date), '%Y%m%d') AS DATE) AS as_of FROM pos_lines
