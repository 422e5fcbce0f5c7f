WITH t1 AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY post_id, id ORDER BY fetched_at DESC) AS rn
                 FROM comment_sightings WHERE kind = 't1') WHERE rn = 1)
SELECT post_id, count(DISTINCT id) AS comments, count(*) FILTER (WHERE parent_id IS NULL) AS top_level,
       (SELECT timezone('UTC', max(fetched_at)) FROM comment_sightings c WHERE c.post_id = t1.post_id) AS last_fetched
FROM t1 GROUP BY post_id
