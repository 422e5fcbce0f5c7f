"""Multi-step jobs that write: the daily extract, transform and load, and backfills."""
