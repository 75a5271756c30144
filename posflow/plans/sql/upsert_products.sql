-- The product master after the merge: staged codes take the staged row, others keep theirs.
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
SELECT COALESCE(s.jan_code, t.jan_code) AS jan_code,
       CASE WHEN s.jan_code IS NOT NULL THEN s.jan_name ELSE t.jan_name END AS jan_name,
       CASE WHEN s.jan_code IS NOT NULL THEN s.item_code ELSE t.item_code END AS item_code,
       CASE WHEN s.jan_code IS NOT NULL THEN s.check_flag ELSE t.check_flag END AS check_flag,
       CASE WHEN s.jan_code IS NOT NULL THEN s.maker_code ELSE t.maker_code END AS maker_code,
       CASE WHEN s.jan_code IS NOT NULL THEN s.brand_code ELSE t.brand_code END AS brand_code,
       CASE WHEN s.jan_code IS NOT NULL THEN s.soo_item ELSE t.soo_item END AS soo_item,
       CASE WHEN s.jan_code IS NOT NULL THEN s.dummy ELSE t.dummy END AS dummy
FROM product_master t FULL OUTER JOIN dedup_products s ON t.jan_code = s.jan_code
