WITH c AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id, id ORDER BY fetched_at DESC) AS rn
    FROM comment_sightings WHERE kind = 't1') WHERE rn = 1),
per_post AS (
  SELECT post_id, count(DISTINCT id) AS comments, count(*) FILTER (WHERE parent_id IS NULL) AS top_level,
         count(DISTINCT author) FILTER (WHERE author NOT IN ('', '[deleted]')) AS commenters,
         count(*) FILTER (WHERE is_submitter) AS submitter_replies, max(score) AS max_comment_score
  FROM c GROUP BY post_id),
served AS (
  SELECT id, num_comments AS reported_comments FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC NULLS LAST, num_comments DESC NULLS LAST) AS rn
    FROM served_posts WHERE id IS NOT NULL) WHERE rn = 1)
SELECT s.id, coalesce(comments, 0) AS comments, coalesce(top_level, 0) AS top_level,
       coalesce(commenters, 0) AS commenters, coalesce(submitter_replies, 0) AS submitter_replies,
       max_comment_score, reported_comments
FROM served s LEFT JOIN per_post p ON p.post_id = s.id
