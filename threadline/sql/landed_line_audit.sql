WITH cur AS (
  SELECT * FROM landed_lines l WHERE attempt = (SELECT max(attempt) FROM landed_lines m WHERE m.path = l.path)),
k AS (
  SELECT *, regexp_full_match(line, '\s*') AS blank,
         NOT regexp_full_match(line, '\s*') AND coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false) AS obj
  FROM cur),
t AS (
  SELECT * REPLACE (CASE WHEN obj THEN line END AS line),
    json_keys(CASE WHEN obj THEN line END) AS keys,
    CASE WHEN obj THEN
      (json_type(CASE WHEN obj THEN line END, '$.id') NOT IN ('VARCHAR', 'NULL')) OR (json_type(line, '$.title') NOT IN ('VARCHAR', 'NULL'))
      OR (json_type(line, '$.author') NOT IN ('VARCHAR', 'NULL')) OR (json_type(line, '$.subreddit') NOT IN ('VARCHAR', 'NULL'))
      OR (json_type(line, '$.url') NOT IN ('VARCHAR', 'NULL')) OR (json_type(line, '$.selftext') NOT IN ('VARCHAR', 'NULL'))
      OR (json_type(line, '$.extracted_at') NOT IN ('VARCHAR', 'NULL'))
      OR (json_type(line, '$.score') NOT IN ('BIGINT', 'UBIGINT', 'NULL'))
      OR (json_type(line, '$.num_comments') NOT IN ('BIGINT', 'UBIGINT', 'NULL'))
      OR (json_type(line, '$.upvote_ratio') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'))
      OR (json_type(line, '$.created_utc') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'))
      OR (json_type(line, '$.is_video') NOT IN ('BOOLEAN', 'NULL'))
      OR (json_type(line, '$.over_18') NOT IN ('BOOLEAN', 'NULL'))
      OR (json_type(line, '$.stickied') NOT IN ('BOOLEAN', 'NULL'))
    END AS wrong
  FROM k)
SELECT path, any_value(subreddit) AS subreddit, any_value(ds) AS ds, count(*) AS lines,
       count(*) FILTER (WHERE blank) AS blank,
       count(*) FILTER (WHERE NOT blank AND NOT obj) AS malformed,
       count(*) FILTER (WHERE obj AND len(list_filter(['id','title','author','score','upvote_ratio','num_comments',
           'created_utc','subreddit','url','selftext','is_video','over_18','stickied','extracted_at'],
           lambda x: NOT list_contains(keys, x))) > 0) AS missing_keys,
       count(*) FILTER (WHERE obj AND len(list_filter(keys, lambda x: NOT list_contains(['id','title','author','score',
           'upvote_ratio','num_comments','created_utc','subreddit','url','selftext','is_video','over_18','stickied',
           'extracted_at'], x))) > 0) AS extra_keys,
       count(*) FILTER (WHERE obj AND coalesce(wrong, false)) AS wrong_type
FROM t GROUP BY path
