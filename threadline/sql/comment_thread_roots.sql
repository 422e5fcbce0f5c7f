-- Recursive walk up the parent links; cycles stop once the walk is longer than the comment count.
WITH RECURSIVE nodes AS (
  SELECT id, post_id, parent_id FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn
    FROM comment_sightings WHERE kind = 't1') WHERE rn = 1),
walk(id, cur, parent, steps) AS (
  SELECT id, id, parent_id, 0 FROM nodes
  UNION ALL
  SELECT w.id, n.id, n.parent_id, w.steps + 1
  FROM walk w JOIN nodes n ON n.id = w.parent
  WHERE w.steps < (SELECT count(*) FROM nodes)),
roots AS (SELECT id, cur AS root_id, steps FROM walk WHERE parent IS NULL)
SELECT n.id, n.post_id, r.root_id, CAST(r.steps AS INTEGER) AS depth, r.root_id IS NULL AS orphan
FROM nodes n LEFT JOIN roots r ON r.id = n.id
