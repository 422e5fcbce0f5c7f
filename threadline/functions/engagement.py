"""Numeric column functions: engagement ratio and listing rank keys."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A post is high-engagement when its ratio is strictly above this.
HIGH_ENGAGEMENT_THRESHOLD = 10.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def engagement_ratio(score: Column | str = "score", num_comments: Column | str = "num_comments") -> Column:
    """score / (num_comments + 1) as a double; null on a null input or a zero divisor."""
    return F.try_divide(_col(score).cast("double"), (_col(num_comments) + F.lit(1)).cast("double"))


def high_engagement(ratio: Column | str, threshold: float = HIGH_ENGAGEMENT_THRESHOLD) -> Column:
    """True when the ratio is above the threshold; a null ratio gives false."""
    return F.coalesce(_col(ratio) > F.lit(threshold), F.lit(False))


def age_hours(created_utc: Column | str, as_of: Column) -> Column:
    """Hours between a post's creation (epoch seconds) and the as-of time (epoch seconds)."""
    return (as_of - _col(created_utc)) / F.lit(3600.0)


def hot_score(score: Column | str, created_utc: Column | str, as_of: Column) -> Column:
    """score / (age_hours + 2): newer posts with more votes rank first."""
    return _col(score).cast("double") / (age_hours(created_utc, as_of) + F.lit(2.0))


def rising_score(num_comments: Column | str, created_utc: Column | str, as_of: Column) -> Column:
    """num_comments / (age_hours + 1): young posts gaining comments fastest rank first."""
    return _col(num_comments).cast("double") / (age_hours(created_utc, as_of) + F.lit(1.0))
