WITH ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY post_id ORDER BY position ASC NULLS LAST, fetched_at DESC NULLS LAST,
                                    id ASC NULLS LAST) AS INTEGER) AS rank
  FROM comment_sightings WHERE parent_id IS NULL AND kind = 't1')
SELECT post_id, rank, id, position, author, score, timezone('UTC', fetched_at) AS fetched_at FROM ranked WHERE rank <= 100
