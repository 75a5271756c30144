-- One staged member row per code: the first by the other columns ascending, nulls last.
WITH good_members AS (
  SELECT upload_id, line_no, member_code, sex,
         TRY_CAST(regexp_replace(birthyear, '^ +| +$', '', 'g') AS BIGINT) AS birthyear, zip, belong,
         CASE WHEN admission_date IS NULL OR admission_date = '' THEN NULL
              ELSE TRY_CAST(regexp_replace(admission_date, '^ +| +$', '', 'g') AS BIGINT) END AS admission_date, dummy
  FROM member_feed
  WHERE member_code IS NOT NULL AND member_code <> '' AND sex IS NOT NULL AND sex <> ''
    AND birthyear IS NOT NULL AND birthyear <> '' AND (regexp_matches(regexp_replace(birthyear, '^ +| +$', '', 'g'), '^[+-]?[0-9]+$') AND TRY_CAST(regexp_replace(birthyear, '^ +| +$', '', 'g') AS BIGINT) IS NOT NULL)
    AND (admission_date IS NULL OR admission_date = '' OR (regexp_matches(regexp_replace(admission_date, '^ +| +$', '', 'g'), '^[+-]?[0-9]+$') AND TRY_CAST(regexp_replace(admission_date, '^ +| +$', '', 'g') AS BIGINT) IS NOT NULL))
    AND dummy IS NOT NULL AND dummy <> ''
),
ranked_members AS (
  SELECT member_code, sex, birthyear, zip, belong, admission_date, dummy,
         row_number() OVER (PARTITION BY member_code ORDER BY sex ASC NULLS LAST, birthyear ASC NULLS LAST,
           zip ASC NULLS LAST, belong ASC NULLS LAST, admission_date ASC NULLS LAST, dummy ASC NULLS LAST) AS rn
  FROM good_members
),
dedup_members AS (SELECT * EXCLUDE (rn) FROM ranked_members WHERE rn = 1),
parsed_members AS (
  SELECT member_code, sex, birthyear, zip, belong, CASE WHEN regexp_matches(CAST(admission_date AS VARCHAR), '^[0-9]{8}$')
              THEN CAST(try_strptime(CAST(admission_date AS VARCHAR), '%Y%m%d') AS DATE) END AS admission_date, dummy FROM dedup_members
)
SELECT * FROM dedup_members
