WITH served AS (
  SELECT id, score AS served_score, TRY_CAST(extracted_at AS TIMESTAMP) AS extracted FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY TRY_CAST(extracted_at AS TIMESTAMP) DESC NULLS LAST,
                                 score DESC NULLS LAST) AS rn
    FROM served_posts WHERE id IS NOT NULL) WHERE rn = 1),
latest AS (
  SELECT id, score AS latest_score, timezone('UTC', fetched_at) AS fetched FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC, listing_rank ASC) AS rn
    FROM post_sightings WHERE id IS NOT NULL) WHERE rn = 1)
SELECT s.id, served_score, latest_score, latest_score - served_score AS score_gap, fetched > extracted AS behind
FROM served s JOIN latest l ON s.id = l.id
