-- Uploads failing the folder, extension or feed-name check.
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
)
SELECT upload_id, path, top AS top_folder, ext AS extension, top <> 'data' AS bad_folder, ext <> 'csv.gz' AS bad_extension,
       feed_name NOT IN ('transaction', 'jan', 'member', 'old_new_id', 'item', 'SOO_item', 'office', 'maker', 'brand') AS unknown_feed
FROM parts WHERE top <> 'data' OR ext <> 'csv.gz' OR feed_name NOT IN ('transaction', 'jan', 'member', 'old_new_id', 'item', 'SOO_item', 'office', 'maker', 'brand')
