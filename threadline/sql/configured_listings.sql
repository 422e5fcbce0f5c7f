-- Each enabled community's listing in its own mode, period and size, as of the end of the latest run date.
WITH params AS (SELECT CAST((max(ds) - DATE '1970-01-01' + 1) * 86400 AS DOUBLE) AS as_of_epoch FROM post_sightings),
cfg AS (SELECT subreddit, sort_by AS mode, time_period AS period, listing_limit AS limit_n
        FROM communities WHERE enabled),
c AS (
  SELECT s.*, cfg.mode, cfg.limit_n, (as_of_epoch - s.created_utc) / 3600.0 AS age,
         CASE cfg.period WHEN 'hour' THEN 1 WHEN 'day' THEN 24 WHEN 'week' THEN 168 WHEN 'month' THEN 720
                         WHEN 'year' THEN 8760 END AS period_hours,
         cfg.period, as_of_epoch
  FROM post_sightings s JOIN cfg ON s.subreddit = cfg.subreddit, params),
e AS (
  SELECT *, CASE mode WHEN 'hot' THEN score / (age + 2) WHEN 'new' THEN created_utc
                      WHEN 'top' THEN CAST(score AS DOUBLE) ELSE num_comments / (age + 1) END AS k
  FROM c
  WHERE CASE WHEN mode IN ('hot', 'new') THEN created_utc IS NULL OR created_utc <= as_of_epoch
             WHEN mode = 'top' THEN created_utc IS NOT NULL AND created_utc <= as_of_epoch
                                    AND (period = 'all' OR age <= period_hours)
             ELSE created_utc IS NOT NULL AND created_utc <= as_of_epoch AND age < 24 END),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY subreddit ORDER BY k DESC NULLS LAST, id ASC NULLS LAST,
           url ASC NULLS LAST, fetched_at ASC NULLS LAST, fetch_id ASC NULLS LAST,
           listing_rank ASC NULLS LAST) AS INTEGER) AS rank
  FROM e)
SELECT subreddit, rank, id, score, num_comments, created_utc, fetch_id, listing_rank, mode FROM r WHERE rank <= limit_n
