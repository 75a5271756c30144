-- Per night and JST date of its 11 days: amount and lines of what had been delivered by then.
WITH lines AS (
  SELECT CAST(strptime(delivery_date, '%Y%m%d') AS DATE) AS delivered, CAST(strptime(purchase_date, '%Y%m%d') AS DATE) AS purchase_date, amount
  FROM pos_lines
),
nights AS (SELECT CAST(unnest(generate_series(min(delivered), max(delivered), INTERVAL 1 DAY)) AS DATE) AS as_of FROM lines)
SELECT as_of, purchase_date, sum(amount) AS amount_daily, count(*) AS count_number
FROM nights JOIN lines ON delivered <= as_of AND purchase_date BETWEEN as_of - 10 AND as_of
GROUP BY as_of, purchase_date
