-- One staged product row per code: the first by the other columns ascending, nulls last.
WITH good_products AS (
  SELECT * FROM product_feed
  WHERE jan_code IS NOT NULL AND jan_code <> '' AND jan_name IS NOT NULL AND jan_name <> ''
    AND dummy IS NOT NULL AND dummy <> ''
),
ranked_products AS (
  SELECT jan_code, jan_name, item_code, check_flag, maker_code, brand_code, soo_item, dummy,
         row_number() OVER (PARTITION BY jan_code ORDER BY jan_name ASC NULLS LAST, item_code ASC NULLS LAST,
           check_flag ASC NULLS LAST, maker_code ASC NULLS LAST, brand_code ASC NULLS LAST,
           soo_item ASC NULLS LAST, dummy ASC NULLS LAST) AS rn
  FROM good_products
),
dedup_products AS (SELECT * EXCLUDE (rn) FROM ranked_products WHERE rn = 1)
SELECT * FROM dedup_products
