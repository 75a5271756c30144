-- Links moved one hop forward when their new_id is itself reissued.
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
link_map AS (SELECT DISTINCT old_id, new_id FROM advanced_links)
SELECT * FROM advanced_links
