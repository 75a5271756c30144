-- Per staged product code: insert, update or same, and the number of differing columns.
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
SELECT s.jan_code,
       CASE WHEN s.t_code IS NULL THEN 'insert' WHEN n > 0 THEN 'update' ELSE 'same' END AS action,
       CAST(CASE WHEN s.t_code IS NULL THEN 7 ELSE n END AS INTEGER) AS changed_columns
FROM (SELECT s.jan_code, t.jan_code AS t_code,
        CAST(s.jan_name IS DISTINCT FROM t.jan_name AS INT) + CAST(s.item_code IS DISTINCT FROM t.item_code AS INT)
      + CAST(s.check_flag IS DISTINCT FROM t.check_flag AS INT) + CAST(s.maker_code IS DISTINCT FROM t.maker_code AS INT)
      + CAST(s.brand_code IS DISTINCT FROM t.brand_code AS INT) + CAST(s.soo_item IS DISTINCT FROM t.soo_item AS INT)
      + CAST(s.dummy IS DISTINCT FROM t.dummy AS INT) AS n
      FROM dedup_products s LEFT JOIN product_master t ON s.jan_code = t.jan_code) s
