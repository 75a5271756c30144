-- Codes that equal a master code only without blanks and letter case.
WITH masters AS (
  SELECT 'office' AS kind, office_code AS code FROM offices
  UNION SELECT 'member', member_code FROM member_master
  UNION SELECT kind, code FROM new_codes
),
used AS (
  SELECT 'office' AS kind, 'pos_lines.office' AS source, office AS code, amount FROM pos_lines
  UNION ALL SELECT 'office' AS kind, 'hand_lines.office' AS source, office AS code, amount FROM hand_lines
  UNION ALL SELECT 'office' AS kind, 'member_feed.belong' AS source, belong AS code, NULL AS amount FROM member_feed
  UNION ALL SELECT 'office' AS kind, 'member_master.belong' AS source, belong AS code, NULL AS amount FROM member_master
  UNION ALL SELECT 'member' AS kind, 'pos_lines.member' AS source, member AS code, amount FROM pos_lines
  UNION ALL SELECT 'member' AS kind, 'hand_lines.member' AS source, member AS code, amount FROM hand_lines
  UNION ALL SELECT 'member' AS kind, 'member_feed.member_code' AS source, member_code AS code, NULL AS amount FROM member_feed
  UNION ALL SELECT 'member' AS kind, 'id_links.old_id' AS source, old_id AS code, NULL AS amount FROM id_links
  UNION ALL SELECT 'member' AS kind, 'id_links.new_id' AS source, new_id AS code, NULL AS amount FROM id_links
),
codes AS (SELECT kind, source, code, count(*) AS lines, sum(amount) AS amount FROM used GROUP BY ALL)
SELECT c.source, c.code, m.code AS master_code, c.lines, c.amount
FROM codes c JOIN masters m
  ON m.kind = c.kind AND regexp_replace(lower(m.code), '[ \t\x{A0}\x{3000}]', '', 'g') = regexp_replace(lower(c.code), '[ \t\x{A0}\x{3000}]', '', 'g')
WHERE regexp_replace(c.code, '[ \t\x{A0}\x{3000}]', '', 'g') <> ''
  AND NOT EXISTS (SELECT 1 FROM masters e WHERE e.kind = c.kind AND e.code = c.code)
