WITH hot AS (SELECT * FROM fetch_log WHERE sort_by = 'hot' AND status = 'ok'),
asked AS (SELECT subreddit, ds, max(attempt) AS requested_attempt FROM hot GROUP BY ALL),
wrote AS (SELECT subreddit, ds, max(attempt) AS landed_attempt FROM landed_lines GROUP BY ALL),
requested AS (
  SELECT DISTINCT h.subreddit, h.ds, s.id FROM hot h JOIN asked a ON a.subreddit = h.subreddit AND a.ds = h.ds
    AND a.requested_attempt = h.attempt JOIN post_sightings s ON s.fetch_id = h.fetch_id WHERE s.id IS NOT NULL),
landed AS (
  SELECT DISTINCT l.subreddit, l.ds, json_extract_string(l.line, '$.id') AS id
  FROM landed_lines l JOIN wrote w ON w.subreddit = l.subreddit AND w.ds = l.ds AND w.landed_attempt = l.attempt
  WHERE CASE WHEN json_valid(l.line) THEN json_type(l.line) = 'OBJECT' AND json_type(l.line, '$.id') = 'VARCHAR' ELSE false END),
keys AS (SELECT subreddit, ds FROM asked UNION SELECT subreddit, ds FROM wrote)
SELECT k.subreddit, k.ds, a.requested_attempt, w.landed_attempt,
       (SELECT count(*) FROM requested r WHERE r.subreddit = k.subreddit AND r.ds = k.ds) AS requested,
       (SELECT count(*) FROM landed l WHERE l.subreddit = k.subreddit AND l.ds = k.ds) AS landed,
       (SELECT count(*) FROM (SELECT * FROM requested EXCEPT SELECT * FROM landed) x
        WHERE x.subreddit = k.subreddit AND x.ds = k.ds) AS lost,
       (SELECT count(*) FROM (SELECT * FROM landed EXCEPT SELECT * FROM requested) x
        WHERE x.subreddit = k.subreddit AND x.ds = k.ds) AS extra,
       (SELECT count(*) FROM landed l WHERE l.subreddit = k.subreddit AND l.ds = k.ds
        AND l.id IN (SELECT id FROM served_posts WHERE id IS NOT NULL)) AS served
FROM keys k LEFT JOIN asked a USING (subreddit, ds) LEFT JOIN wrote w USING (subreddit, ds)
