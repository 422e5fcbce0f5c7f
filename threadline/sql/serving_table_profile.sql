SELECT 1 AS position, 'id' AS column_name, 10::INTEGER AS width, count(*) - count(id) AS nulls, count(DISTINCT id) AS distinct_values, max(length(id)) AS longest, count(*) FILTER (WHERE length(id) > 10) AS too_long FROM served_posts
UNION ALL
SELECT 2 AS position, 'title' AS column_name, 500::INTEGER AS width, count(*) - count(title) AS nulls, count(DISTINCT title) AS distinct_values, max(length(title)) AS longest, count(*) FILTER (WHERE length(title) > 500) AS too_long FROM served_posts
UNION ALL
SELECT 3 AS position, 'author' AS column_name, 50::INTEGER AS width, count(*) - count(author) AS nulls, count(DISTINCT author) AS distinct_values, max(length(author)) AS longest, count(*) FILTER (WHERE length(author) > 50) AS too_long FROM served_posts
UNION ALL
SELECT 4 AS position, 'score' AS column_name, NULL::INTEGER AS width, count(*) - count(score) AS nulls, count(DISTINCT score) AS distinct_values, NULL::BIGINT AS longest, NULL::BIGINT AS too_long FROM served_posts
UNION ALL
SELECT 5 AS position, 'upvote_ratio' AS column_name, NULL::INTEGER AS width, count(*) - count(upvote_ratio) AS nulls, count(DISTINCT upvote_ratio) AS distinct_values, NULL::BIGINT AS longest, NULL::BIGINT AS too_long FROM served_posts
UNION ALL
SELECT 6 AS position, 'num_comments' AS column_name, NULL::INTEGER AS width, count(*) - count(num_comments) AS nulls, count(DISTINCT num_comments) AS distinct_values, NULL::BIGINT AS longest, NULL::BIGINT AS too_long FROM served_posts
UNION ALL
SELECT 7 AS position, 'created_utc' AS column_name, NULL::INTEGER AS width, count(*) - count(created_utc) AS nulls, count(DISTINCT created_utc) AS distinct_values, NULL::BIGINT AS longest, NULL::BIGINT AS too_long FROM served_posts
UNION ALL
SELECT 8 AS position, 'subreddit' AS column_name, 50::INTEGER AS width, count(*) - count(subreddit) AS nulls, count(DISTINCT subreddit) AS distinct_values, max(length(subreddit)) AS longest, count(*) FILTER (WHERE length(subreddit) > 50) AS too_long FROM served_posts
UNION ALL
SELECT 9 AS position, 'url' AS column_name, 500::INTEGER AS width, count(*) - count(url) AS nulls, count(DISTINCT url) AS distinct_values, max(length(url)) AS longest, count(*) FILTER (WHERE length(url) > 500) AS too_long FROM served_posts
UNION ALL
SELECT 10 AS position, 'selftext' AS column_name, 2000::INTEGER AS width, count(*) - count(selftext) AS nulls, count(DISTINCT selftext) AS distinct_values, max(length(selftext)) AS longest, count(*) FILTER (WHERE length(selftext) > 2000) AS too_long FROM served_posts
UNION ALL
SELECT 11 AS position, 'is_video' AS column_name, NULL::INTEGER AS width, count(*) - count(is_video) AS nulls, count(DISTINCT is_video) AS distinct_values, NULL::BIGINT AS longest, NULL::BIGINT AS too_long FROM served_posts
UNION ALL
SELECT 12 AS position, 'over_18' AS column_name, NULL::INTEGER AS width, count(*) - count(over_18) AS nulls, count(DISTINCT over_18) AS distinct_values, NULL::BIGINT AS longest, NULL::BIGINT AS too_long FROM served_posts
UNION ALL
SELECT 13 AS position, 'stickied' AS column_name, NULL::INTEGER AS width, count(*) - count(stickied) AS nulls, count(DISTINCT stickied) AS distinct_values, NULL::BIGINT AS longest, NULL::BIGINT AS too_long FROM served_posts
UNION ALL
SELECT 14 AS position, 'engagement_ratio' AS column_name, NULL::INTEGER AS width, count(*) - count(engagement_ratio) AS nulls, count(DISTINCT engagement_ratio) AS distinct_values, NULL::BIGINT AS longest, NULL::BIGINT AS too_long FROM served_posts
UNION ALL
SELECT 15 AS position, 'high_engagement' AS column_name, NULL::INTEGER AS width, count(*) - count(high_engagement) AS nulls, count(DISTINCT high_engagement) AS distinct_values, NULL::BIGINT AS longest, NULL::BIGINT AS too_long FROM served_posts
UNION ALL
SELECT 16 AS position, 'processed_date' AS column_name, NULL::INTEGER AS width, count(*) - count(processed_date) AS nulls, count(DISTINCT processed_date) AS distinct_values, NULL::BIGINT AS longest, NULL::BIGINT AS too_long FROM served_posts
UNION ALL
SELECT 17 AS position, 'extracted_at' AS column_name, 30::INTEGER AS width, count(*) - count(extracted_at) AS nulls, count(DISTINCT extracted_at) AS distinct_values, max(length(extracted_at)) AS longest, count(*) FILTER (WHERE length(extracted_at) > 30) AS too_long FROM served_posts
