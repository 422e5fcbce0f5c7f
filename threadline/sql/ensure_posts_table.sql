-- The existing serving table, unchanged.
SELECT * FROM served_posts
