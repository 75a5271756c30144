-- Each old ID followed along its links to a terminal ID or the greatest ID of the cycle it reaches.
WITH good_links AS (
  SELECT old_id, new_id, dummy FROM id_links
  WHERE old_id IS NOT NULL AND old_id <> '' AND new_id IS NOT NULL AND new_id <> '' AND dummy IS NOT NULL AND dummy <> ''
),
distinct_links AS (SELECT DISTINCT old_id, new_id, dummy FROM good_links),
greatest_links AS (
  SELECT * FROM distinct_links a
  WHERE NOT EXISTS (SELECT 1 FROM distinct_links b WHERE b.old_id = a.old_id AND b.new_id > a.new_id)
),
advanced_links AS (
  SELECT a.old_id, COALESCE(b.new_id, a.new_id) AS new_id, a.dummy
  FROM greatest_links a LEFT JOIN (SELECT DISTINCT old_id, new_id FROM greatest_links) b ON a.new_id = b.old_id
),
link_map AS (SELECT DISTINCT old_id, new_id FROM advanced_links), nxt AS (SELECT DISTINCT old_id AS x, new_id AS y FROM greatest_links),
walk AS (
  WITH RECURSIVE w(start, cur, path) AS (
    SELECT x, y, [x] FROM nxt
    UNION ALL
    SELECT w.start, n.y, list_append(w.path, w.cur) FROM w JOIN nxt n ON w.cur = n.x
    WHERE NOT list_contains(w.path, w.cur)
  )
  SELECT * FROM w
),
ends AS (
  SELECT start, cur, path, list_contains(path, cur) AS cyc FROM walk
  WHERE list_contains(path, cur) OR cur NOT IN (SELECT x FROM nxt)
)
SELECT start AS old_id,
       CASE WHEN cyc THEN list_max(path[list_position(path, cur):]) ELSE cur END AS final_id,
       cyc AS in_cycle
FROM ends
