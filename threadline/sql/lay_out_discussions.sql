WITH RECURSIVE newest AS (
  SELECT * FROM comment_sightings WHERE kind = 't1'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1),
below AS (
  SELECT c.id, c.post_id, 0 AS depth, [{'position': c.position, 'id': c.id}] AS trail
  FROM newest c LEFT JOIN newest p ON c.parent_id = p.id AND c.post_id = p.post_id WHERE p.id IS NULL
  UNION ALL
  SELECT c.id, c.post_id, b.depth + 1, list_append(b.trail, {'position': c.position, 'id': c.id})
  FROM below b JOIN newest c ON c.parent_id = b.id AND c.post_id = b.post_id),
above AS (SELECT unnest(trail).id AS id, count(*) - 1 AS replies FROM below GROUP BY 1)
SELECT b.post_id, row_number() OVER (PARTITION BY b.post_id ORDER BY b.trail) AS place, b.id, b.depth, a.replies,
       CASE WHEN coalesce(c.author, '') = '' THEN '[deleted]' ELSE c.author END AS author,
       left(coalesce(c.body, ''), 1000) AS body
FROM below b JOIN above a ON a.id = b.id JOIN newest c ON c.id = b.id
