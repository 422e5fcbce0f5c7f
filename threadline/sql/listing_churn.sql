WITH ranked AS (
  SELECT subreddit, ds, id, row_number() OVER (PARTITION BY ds, subreddit
           ORDER BY score / ((CAST((ds - DATE '1970-01-01' + 1) * 86400 AS DOUBLE) - created_utc) / 3600.0 + 2)
                    DESC NULLS LAST, id ASC NULLS LAST, url ASC NULLS LAST, fetched_at ASC NULLS LAST,
                    fetch_id ASC NULLS LAST, listing_rank ASC NULLS LAST) AS rk
  FROM post_sightings
  WHERE created_utc IS NULL OR created_utc <= CAST((ds - DATE '1970-01-01' + 1) * 86400 AS DOUBLE)),
hot AS (SELECT DISTINCT subreddit, ds, id FROM ranked WHERE rk <= 50 AND id IS NOT NULL)
SELECT h.subreddit, h.ds, count(*) AS listed,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM hot p WHERE p.subreddit = h.subreddit AND p.id = h.id
                                          AND p.ds = h.ds - 1)) AS entered,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM hot p WHERE p.subreddit = h.subreddit AND p.id = h.id
                                      AND p.ds = h.ds - 1)) AS stayed,
       any_value((SELECT count(*) FROM hot p WHERE p.subreddit = h.subreddit AND p.ds = h.ds - 1
                  AND NOT EXISTS (SELECT 1 FROM hot q WHERE q.subreddit = p.subreddit AND q.ds = h.ds
                                  AND q.id = p.id))) AS "left"
FROM hot h GROUP BY h.subreddit, h.ds
