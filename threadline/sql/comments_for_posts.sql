-- Comment rows of posts present in the serving table.
SELECT * REPLACE (timezone('UTC', fetched_at) AS fetched_at) FROM comment_sightings c WHERE c.post_id IN (SELECT id FROM served_posts)
