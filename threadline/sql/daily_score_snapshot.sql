WITH daily AS (
  SELECT id, ds, score, num_comments, upvote_ratio FROM (
    SELECT *, row_number() OVER (PARTITION BY id, ds ORDER BY fetched_at DESC, fetch_id DESC, listing_rank ASC) AS rn
    FROM post_sightings WHERE id IS NOT NULL) WHERE rn = 1)
SELECT *, score - lag(score) OVER (PARTITION BY id ORDER BY ds) AS score_change FROM daily
