-- Per run date: listing requests, items fetched and full pages of 100.
WITH per_fetch AS (
  SELECT f.fetch_id, f.ds, count(s.fetch_id) AS items FROM fetch_log f
  LEFT JOIN post_sightings s ON s.fetch_id = f.fetch_id GROUP BY f.fetch_id, f.ds)
SELECT ds, count(*) AS requests, sum(items)::BIGINT AS items, sum(CAST(floor(items / 100) AS BIGINT))::BIGINT AS pages
FROM per_fetch GROUP BY ds
