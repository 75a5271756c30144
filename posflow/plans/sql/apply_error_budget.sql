-- Per upload: lines, bad lines, and whether the bad lines stay within the feed's budget.
WITH validated AS (
  SELECT 'jan' AS feed, upload_id, line_no,
         CASE WHEN (jan_code IS NULL OR jan_code = '') THEN 'missing:jan_code' WHEN (jan_name IS NULL OR jan_name = '') THEN 'missing:jan_name'
              WHEN (dummy IS NULL OR dummy = '') THEN 'missing:dummy' END AS reason
  FROM product_feed
  UNION ALL
  SELECT 'member', upload_id, line_no,
         CASE WHEN (member_code IS NULL OR member_code = '') THEN 'missing:member_code' WHEN (sex IS NULL OR sex = '') THEN 'missing:sex'
              WHEN (birthyear IS NULL OR birthyear = '') THEN 'missing:birthyear' WHEN NOT (regexp_matches(regexp_replace(birthyear, '^ +| +$', '', 'g'), '^[+-]?[0-9]+$') AND TRY_CAST(regexp_replace(birthyear, '^ +| +$', '', 'g') AS BIGINT) IS NOT NULL) THEN 'not_integer:birthyear'
              WHEN NOT (admission_date IS NULL OR admission_date = '') AND NOT (regexp_matches(regexp_replace(admission_date, '^ +| +$', '', 'g'), '^[+-]?[0-9]+$') AND TRY_CAST(regexp_replace(admission_date, '^ +| +$', '', 'g') AS BIGINT) IS NOT NULL) THEN 'not_integer:admission_date'
              WHEN (dummy IS NULL OR dummy = '') THEN 'missing:dummy' END
  FROM member_feed
  UNION ALL
  SELECT 'old_new_id', upload_id, line_no,
         CASE WHEN (old_id IS NULL OR old_id = '') THEN 'missing:old_id' WHEN (new_id IS NULL OR new_id = '') THEN 'missing:new_id'
              WHEN (dummy IS NULL OR dummy = '') THEN 'missing:dummy' END
  FROM id_links
)
SELECT upload_id, feed, count(*) AS lines, count(reason) AS bad_lines, count(reason) <= CASE feed WHEN 'transaction' THEN 0 WHEN 'jan' THEN 10 WHEN 'member' THEN 40 WHEN 'old_new_id' THEN 10 WHEN 'item' THEN 30 WHEN 'SOO_item' THEN 70 WHEN 'office' THEN 10 WHEN 'maker' THEN 4000 WHEN 'brand' THEN 70 END AS accepted
FROM validated GROUP BY upload_id, feed
