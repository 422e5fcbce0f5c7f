"""String column functions: author fill-in, text bounds, title cleaning and tokens."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Placeholder the source uses for a missing or deleted account.
DELETED_AUTHOR = "[deleted]"

# Self text of a post and body of a comment are bounded to these many code points.
SELFTEXT_LIMIT = 2000
COMMENT_BODY_LIMIT = 1000

# Characters title cleaning keeps after lower-casing: ASCII letters, digits,
# '_' and ASCII white space (space, tab, newline, vertical tab, form feed, return).
TITLE_CLEAN_PATTERN = r"[^a-z0-9_ \t\n\x0B\f\r]"

# A title word: a maximal run of three or more ASCII letters that touches no
# Unicode letter, digit or '_' on either side.
TITLE_WORD_PATTERN = r"(?<![\p{L}\p{N}_])[a-z]{3,}(?![\p{L}\p{N}_])"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def author_or_deleted(author: Column | str) -> Column:
    """A null or empty author becomes '[deleted]'; anything else is kept as is."""
    return F.coalesce(F.nullif(_col(author), F.lit("")), F.lit(DELETED_AUTHOR))


def truncate_text(text: Column | str, limit: int) -> Column:
    """Null becomes the empty string, then only the first `limit` code points stay."""
    return F.substring(F.coalesce(_col(text), F.lit("")), 1, limit)


def cut_to_width(text: Column | str, width: int) -> Column:
    """Keeps the first `width` code points; null stays null."""
    return F.substring(_col(text), 1, width)


def title_clean(title: Column | str) -> Column:
    """Lower-cases and deletes every character but ASCII letters, digits, '_' and white space.

    Accented letters are deleted, not folded, and no trimming or space
    collapsing happens. Null stays null.
    """
    return F.regexp_replace(F.lower(_col(title)), TITLE_CLEAN_PATTERN, "")


def title_tokens(title: Column | str) -> Column:
    """Array of the title words of the lower-cased raw title (see TITLE_WORD_PATTERN)."""
    return F.regexp_extract_all(F.lower(_col(title)), F.lit(TITLE_WORD_PATTERN), 0)


def is_blank(text: Column | str) -> Column:
    """True for an empty or white-space-only string."""
    return _col(text).rlike(r"^\s*$")


def tag_source(value: str) -> Column:
    """Stamps the caller's community name (or post id) on every row, instead of reading it from the record."""
    return F.lit(value)
