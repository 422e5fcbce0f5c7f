-- Current, non-empty landed files of the latest landed run date, with relative locations.
WITH day AS (SELECT * FROM landed_lines WHERE ds = (SELECT max(ds) FROM landed_lines)),
cur AS (SELECT * FROM day d WHERE attempt = (SELECT max(attempt) FROM day m WHERE m.path = d.path))
SELECT any_value(subreddit) AS subreddit, path AS uri, path AS key, '' AS root, count(*) AS record_count,
       strftime(any_value(ds), '%Y-%m-%d') AS date
FROM cur WHERE NOT regexp_full_match(line, '\s*') GROUP BY path
