-- Sightings passing both row rules of cleaning.
SELECT * REPLACE (timezone('UTC', fetched_at) AS fetched_at) FROM post_sightings WHERE score >= 0 AND created_utc IS NOT NULL
