"""threadline: forum-post ETL and analytics as Spark DataFrame jobs.

Posts and comments seen in community listings are ranked, normalised, landed
as JSON Lines, curated into Parquet and upserted into a serving table; the
serving table then answers volume, engagement and title-word questions. Every
step is a DataFrame transformation, so it runs the same on a laptop and on a
cluster.
"""

__version__ = "0.1.0"
