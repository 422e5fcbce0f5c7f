SELECT path, any_value(subreddit) AS subreddit, any_value(ds) AS ds, attempt,
       (SELECT max(attempt) FROM landed_lines m WHERE m.path = l.path) AS current_attempt, count(*) AS lines
FROM landed_lines l GROUP BY path, attempt
HAVING attempt < (SELECT max(attempt) FROM landed_lines m WHERE m.path = l.path)
