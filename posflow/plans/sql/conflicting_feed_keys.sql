-- Staged product codes carrying at least two different rows.
WITH good_products AS (
  SELECT * FROM product_feed
  WHERE jan_code IS NOT NULL AND jan_code <> '' AND jan_name IS NOT NULL AND jan_name <> ''
    AND dummy IS NOT NULL AND dummy <> ''
)
SELECT jan_code, count(*) AS rows,
       count(DISTINCT [jan_code, jan_name, item_code, check_flag, maker_code, brand_code, soo_item, dummy]) AS distinct_rows,
       count(DISTINCT upload_id) AS uploads
FROM good_products GROUP BY jan_code
HAVING count(DISTINCT [jan_code, jan_name, item_code, check_flag, maker_code, brand_code, soo_item, dummy]) >= 2
