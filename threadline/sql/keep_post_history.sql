WITH seen AS (
  SELECT *, {'a': title, 'b': author, 'c': score, 'd': upvote_ratio, 'e': num_comments, 'f': created_utc, 'g': url,
             'h': selftext, 'i': is_video, 'j': over_18, 'k': stickied} AS state
  FROM post_sightings WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, fetched_at ORDER BY fetch_id DESC, listing_rank) = 1),
starts AS (
  SELECT * FROM seen
  WINDOW w AS (PARTITION BY id ORDER BY fetched_at)
  QUALIFY row_number() OVER w = 1 OR state IS DISTINCT FROM lag(state) OVER w)
SELECT id, fetched_at AS valid_from, lead(fetched_at) OVER (PARTITION BY id ORDER BY fetched_at) AS valid_to, subreddit,
       title, author, score, upvote_ratio, num_comments, created_utc, url, selftext, is_video, over_18, stickied
FROM starts
