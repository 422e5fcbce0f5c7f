SELECT id, post_id, coalesce(nullif(author, ''), '[deleted]') AS author, substr(coalesce(body, ''), 1, 1000) AS body, score,
       created_utc, is_submitter, stickied, strftime(timezone('UTC', fetched_at), '%Y-%m-%dT%H:%M:%S.%f') AS extracted_at
FROM comment_sightings WHERE kind = 't1' AND post_id IN (SELECT id FROM served_posts WHERE id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
