-- The newest sighting per id (null ids one group).
SELECT * EXCLUDE (rn) REPLACE (timezone('UTC', fetched_at) AS fetched_at) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC, listing_rank ASC) AS rn
  FROM post_sightings) WHERE rn = 1
