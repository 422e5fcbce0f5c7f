"""Column-level functions: text, time, engagement and JSON Lines helpers."""

from threadline.functions.engagement import (
    HIGH_ENGAGEMENT_THRESHOLD,
    age_hours,
    engagement_ratio,
    high_engagement,
    hot_score,
    rising_score,
)
from threadline.functions.json_lines import parse_raw_line, to_json_line, with_line_kinds, with_raw_fields
from threadline.functions.text import (
    COMMENT_BODY_LIMIT,
    DELETED_AUTHOR,
    SELFTEXT_LIMIT,
    author_or_deleted,
    cut_to_width,
    is_blank,
    tag_source,
    title_clean,
    title_tokens,
    truncate_text,
)
from threadline.functions.time import (
    created_timestamp,
    end_of_day_epoch,
    epoch_seconds,
    parse_utc_text,
    partition_parts,
    partition_path,
    processed_date,
    utc_date,
    utc_iso_text,
    utc_wall_clock,
)

__all__ = [
    "COMMENT_BODY_LIMIT", "DELETED_AUTHOR", "HIGH_ENGAGEMENT_THRESHOLD", "SELFTEXT_LIMIT",
    "age_hours", "author_or_deleted", "created_timestamp", "cut_to_width", "end_of_day_epoch",
    "engagement_ratio", "epoch_seconds", "high_engagement", "hot_score", "is_blank",
    "parse_raw_line", "parse_utc_text", "partition_parts", "rising_score",
    "title_clean", "title_tokens", "to_json_line", "truncate_text", "utc_date", "utc_iso_text",
    "utc_wall_clock", "with_line_kinds", "with_raw_fields", "tag_source", "partition_path", "processed_date",
]
