SELECT f.fetch_id, f.subreddit, f.ds, timezone('UTC', f.requested_at) AS requested_at,
       CAST(CAST(timezone('UTC', f.requested_at) AS DATE) - f.ds AS INTEGER) AS days_late,
       (SELECT count(*) FROM post_sightings s WHERE s.fetch_id = f.fetch_id) AS sightings
FROM fetch_log f WHERE CAST(timezone('UTC', f.requested_at) AS DATE) > f.ds
