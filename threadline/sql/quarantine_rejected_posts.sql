-- Sightings of the latest run date dropped by cleaning, with the first matching reason.
WITH batch AS (
  SELECT * FROM post_sightings WHERE ds = (SELECT max(ds) FROM post_sightings)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC, listing_rank ASC) AS rn
  FROM batch WHERE score >= 0 AND created_utc IS NOT NULL
)
SELECT CASE WHEN score IS NULL THEN 'null_score' WHEN score < 0 THEN 'negative_score'
            ELSE 'null_created' END AS reason, * REPLACE (timezone('UTC', fetched_at) AS fetched_at)
FROM batch WHERE score IS NULL OR score < 0 OR created_utc IS NULL
UNION ALL
SELECT 'duplicate' AS reason, * EXCLUDE (rn) REPLACE (timezone('UTC', fetched_at) AS fetched_at) FROM ranked WHERE rn > 1
