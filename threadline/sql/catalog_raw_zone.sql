-- The raw zone as a table: parsed fields plus community, year, month and day partitions.
WITH cur AS (
  SELECT * FROM landed_lines l WHERE attempt = (SELECT max(attempt) FROM landed_lines m WHERE m.path = l.path)),
lines AS (
  SELECT *, coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false) AS obj
  FROM cur WHERE NOT regexp_full_match(line, '\s*')),
objs AS (SELECT * REPLACE (CASE WHEN obj THEN line END AS line) FROM lines),
raw AS (
  SELECT line_id, path, ds AS file_ds, subreddit AS file_subreddit,
    CASE WHEN obj AND json_type(line, '$.id') = 'VARCHAR' THEN json_extract_string(line, '$.id') END AS id,
    CASE WHEN obj AND json_type(line, '$.title') = 'VARCHAR' THEN json_extract_string(line, '$.title') END AS title,
    CASE WHEN obj AND json_type(line, '$.author') = 'VARCHAR' THEN json_extract_string(line, '$.author') END AS author,
    CASE WHEN obj AND json_type(line, '$.score') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(line, '$.score') AS BIGINT) END AS score,
    CASE WHEN obj AND json_type(line, '$.upvote_ratio') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(line, '$.upvote_ratio') AS DOUBLE) END AS upvote_ratio,
    CASE WHEN obj AND json_type(line, '$.num_comments') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(line, '$.num_comments') AS BIGINT) END AS num_comments,
    CASE WHEN obj AND json_type(line, '$.created_utc') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(line, '$.created_utc') AS DOUBLE) END AS created_utc,
    CASE WHEN obj AND json_type(line, '$.subreddit') = 'VARCHAR' THEN json_extract_string(line, '$.subreddit') END AS subreddit,
    CASE WHEN obj AND json_type(line, '$.url') = 'VARCHAR' THEN json_extract_string(line, '$.url') END AS url,
    CASE WHEN obj AND json_type(line, '$.selftext') = 'VARCHAR' THEN json_extract_string(line, '$.selftext') END AS selftext,
    CASE WHEN obj AND json_type(line, '$.is_video') = 'BOOLEAN' THEN CAST(json_extract(line, '$.is_video') AS BOOLEAN) END AS is_video,
    CASE WHEN obj AND json_type(line, '$.over_18') = 'BOOLEAN' THEN CAST(json_extract(line, '$.over_18') AS BOOLEAN) END AS over_18,
    CASE WHEN obj AND json_type(line, '$.stickied') = 'BOOLEAN' THEN CAST(json_extract(line, '$.stickied') AS BOOLEAN) END AS stickied,
    CASE WHEN obj AND json_type(line, '$.extracted_at') = 'VARCHAR' THEN json_extract_string(line, '$.extracted_at') END AS extracted_at
  FROM objs)
SELECT id, title, author, score, upvote_ratio, num_comments, created_utc, subreddit, url, selftext,
       is_video, over_18, stickied, extracted_at, file_subreddit AS community,
       CAST(year(file_ds) AS INTEGER) AS year, CAST(month(file_ds) AS INTEGER) AS month,
       CAST(day(file_ds) AS INTEGER) AS day
FROM raw
