"""Time column functions that give the same answer whatever the session time zone.

Instants are carried as Spark TIMESTAMP values and converted through epoch
microseconds, so UTC text, UTC dates and epoch seconds never depend on
`spark.sql.session.timeZone`.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

SECONDS_PER_DAY = 86400
MICROS_PER_SECOND = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC wall-clock reading of an instant, as TIMESTAMP_NTZ."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), epoch)


def utc_iso_text(ts: Column | str) -> Column:
    """An instant as UTC text 'yyyy-MM-ddTHH:mm:ss.ffffff', always six fraction digits."""
    micros = F.unix_micros(_col(ts))
    wall = utc_wall_clock(ts).cast("string")
    fraction = F.lpad(F.pmod(micros, F.lit(MICROS_PER_SECOND)).cast("string"), 6, "0")
    return F.concat(F.translate(F.substring(wall, 1, 19), " ", "T"), F.lit("."), fraction)


def parse_utc_text(text: Column | str) -> Column:
    """Reads ISO text without an offset as a UTC wall-clock TIMESTAMP_NTZ; bad text gives null."""
    return _col(text).try_cast("timestamp_ntz")


def epoch_seconds(ts: Column | str) -> Column:
    """An instant as epoch seconds (double, microseconds kept)."""
    return F.unix_micros(_col(ts)) / F.lit(float(MICROS_PER_SECOND))


def created_timestamp(created_utc: Column | str) -> Column:
    """Epoch seconds (double, fraction kept) as a TIMESTAMP, rounded to the microsecond."""
    return F.timestamp_micros(F.round(_col(created_utc) * F.lit(MICROS_PER_SECOND)).cast("long"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    micros = F.unix_micros(_col(ts))
    days = (micros - F.pmod(micros, F.lit(SECONDS_PER_DAY * MICROS_PER_SECOND))) / F.lit(
        SECONDS_PER_DAY * MICROS_PER_SECOND)
    return F.date_from_unix_date(days.cast("int"))


def end_of_day_epoch(ds: Column | str) -> Column:
    """Epoch seconds of the end of a run date (midnight UTC after it), as a double."""
    return ((F.unix_date(_col(ds)) + F.lit(1)) * F.lit(SECONDS_PER_DAY)).cast("double")


def partition_parts(ds: Column | str) -> tuple[Column, Column, Column]:
    """Zero-padded year, month and day text of a date, for date-partitioned paths."""
    d = _col(ds)
    return (
        F.lpad(F.year(d).cast("string"), 4, "0"),
        F.lpad(F.month(d).cast("string"), 2, "0"),
        F.lpad(F.dayofmonth(d).cast("string"), 2, "0"),
    )


def processed_date(date=None) -> Column:
    """The processing date: the given date, or today's date when none is given."""
    return F.lit(date).cast("date") if date is not None else F.current_date()


def partition_path(ds: Column | str, prefix: str = "") -> Column:
    """The date-partitioned folder of a run date: `<prefix>year=YYYY/month=MM/day=DD`."""
    year, month, day = partition_parts(ds)
    return F.concat(F.lit(prefix + "year="), year, F.lit("/month="), month, F.lit("/day="), day)
