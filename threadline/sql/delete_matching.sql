-- Served rows whose id is no id sighted on the latest run date.
SELECT * FROM served_posts t
WHERE NOT EXISTS (SELECT 1 FROM post_sightings s
                  WHERE s.ds = (SELECT max(ds) FROM post_sightings) AND s.id = t.id)
