-- Feed, delivery date and destination of each upload, or the first reason it cannot load.
WITH parts AS (
  SELECT *, CASE WHEN is_diff AND regexp_matches(rest, '^(.*)_([0-9]{8})$') THEN regexp_extract(rest, '_([0-9]{8})$', 1) END AS delivery_date,
         CASE WHEN is_diff AND regexp_matches(rest, '^(.*)_([0-9]{8})$') THEN regexp_replace(rest, '_[0-9]{8}$', '') ELSE rest END AS feed_name
  FROM (
    SELECT *, starts_with(stem, 'diff_') AS is_diff, CASE WHEN starts_with(stem, 'diff_') THEN substr(stem, 6) ELSE stem END AS rest
    FROM (
      SELECT *, CASE WHEN strpos(name, '.') > 0 THEN substr(name, strpos(name, '.') + 1) ELSE '' END AS ext,
             CASE WHEN strpos(name, '.') > 0 THEN substr(name, 1, strpos(name, '.') - 1) ELSE name END AS stem
      FROM (SELECT *, split_part(path, '/', 1) AS top, regexp_extract(path, '([^/]*)$', 1) AS name FROM feed_files)
    )
  )
),
routed AS (
  SELECT *, CASE WHEN top <> 'data' THEN 'bad_folder' WHEN ext <> 'csv.gz' THEN 'bad_extension'
                 WHEN feed_name NOT IN ('transaction', 'jan', 'member', 'old_new_id', 'item', 'SOO_item', 'office', 'maker', 'brand') THEN 'unknown_feed'
                 WHEN feed_name = 'transaction' AND delivery_date IS NULL THEN 'missing_delivery_date' END AS reason
  FROM parts
)
SELECT upload_id, CASE WHEN reason IS NULL THEN feed_name END AS feed, delivery_date,
       CASE WHEN reason IS NULL THEN CASE feed_name WHEN 'transaction' THEN 'transaction_source' WHEN 'jan' THEN 'jan_source'
            WHEN 'member' THEN 'member_source' WHEN 'old_new_id' THEN 'old_new_id_source' ELSE feed_name END END AS destination,
       reason
FROM routed
