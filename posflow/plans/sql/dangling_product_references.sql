-- Master products whose classification, maker, brand or second-hierarchy code is NULL or matches nothing.
SELECT 'item' AS reference, count(*) FILTER (WHERE item_code IS NULL) AS null_refs,
       count(*) FILTER (WHERE item_code IS NOT NULL AND item_code NOT IN (SELECT item_code FROM item_classes WHERE item_code IS NOT NULL)) AS dangling,
       count(DISTINCT item_code) FILTER (WHERE item_code IS NOT NULL AND item_code NOT IN (SELECT item_code FROM item_classes WHERE item_code IS NOT NULL)) AS codes
FROM product_master
UNION ALL
SELECT 'maker', count(*) FILTER (WHERE maker_code IS NULL),
       count(*) FILTER (WHERE maker_code IS NOT NULL AND maker_code NOT IN (SELECT maker_code FROM makers WHERE maker_code IS NOT NULL)),
       count(DISTINCT maker_code) FILTER (WHERE maker_code IS NOT NULL AND maker_code NOT IN (SELECT maker_code FROM makers WHERE maker_code IS NOT NULL))
FROM product_master
UNION ALL
SELECT 'brand', count(*) FILTER (WHERE brand_code IS NULL),
       count(*) FILTER (WHERE brand_code IS NOT NULL AND brand_code NOT IN (SELECT brand_code FROM brands WHERE brand_code IS NOT NULL)),
       count(DISTINCT brand_code) FILTER (WHERE brand_code IS NOT NULL AND brand_code NOT IN (SELECT brand_code FROM brands WHERE brand_code IS NOT NULL))
FROM product_master
UNION ALL
SELECT 'soo', count(*) FILTER (WHERE soo_item IS NULL),
       count(*) FILTER (WHERE soo_item IS NOT NULL AND soo_item NOT IN (SELECT soo_code FROM soo_classes WHERE soo_code IS NOT NULL)),
       count(DISTINCT soo_item) FILTER (WHERE soo_item IS NOT NULL AND soo_item NOT IN (SELECT soo_code FROM soo_classes WHERE soo_code IS NOT NULL))
FROM product_master
