WITH days AS (SELECT DISTINCT ds FROM fetch_log),
enabled AS (SELECT DISTINCT subreddit FROM communities WHERE enabled)
SELECT e.subreddit, d.ds,
       (SELECT count(*) FROM fetch_log f WHERE f.subreddit = e.subreddit AND f.ds = d.ds) AS fetches,
       (SELECT count(*) FROM fetch_log f WHERE f.subreddit = e.subreddit AND f.ds = d.ds AND attempt > 1) AS retries,
       (SELECT count(*) FROM fetch_log f WHERE f.subreddit = e.subreddit AND f.ds = d.ds AND status = 'empty') AS empty,
       EXISTS (SELECT 1 FROM fetch_log f WHERE f.subreddit = e.subreddit AND f.ds = d.ds
               AND sort_by = 'hot' AND status = 'ok') AS hot_fetched
FROM enabled e, days d
