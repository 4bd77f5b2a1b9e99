"""Scalar column helpers built from Spark built-in functions.

Everything here returns a ``Column`` so it stays inside whole-stage codegen.
Helpers that deal with time are written to give the same answer whatever the
session time zone is.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = "yyyy-MM-dd"
# Pattern of the run log's text times, e.g. 'Jun 05 2026 03:04:05:123PM'.
LOG_TIME_PATTERN = "MMM dd yyyy hh:mm:ss:SSSa"

UTC = _dt.timezone.utc


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_instant(value: str | _dt.datetime) -> Column:
    """A TIMESTAMP literal for an instant given in UTC ('2026-10-01T00:00')."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", ""))
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return F.lit(value)



def strict_date(c: Column | str, pattern: str = ISO_DATE) -> Column:
    """Parse text as a date in exactly ``yyyy-MM-dd``; anything else is NULL."""
    c = col_of(c)
    return F.when(
        c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, pattern)
    )


def utc_wall_clock(ts: Column | str) -> Column:
    """Shift an instant so that the session zone shows its UTC wall clock."""
    return F.to_utc_timestamp(col_of(ts), F.current_timezone())


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, independent of the session zone."""
    return F.to_date(utc_wall_clock(ts))



def parse_utc_text(c: Column | str, pattern: str = LOG_TIME_PATTERN) -> Column:
    """Parse wall-clock text written in UTC to an instant; NULL if it does not match."""
    return F.try_to_timestamp(F.concat(col_of(c), F.lit(" +0000")), F.lit(f"{pattern} xx"))


def format_utc(ts: Column | str, pattern: str) -> Column:
    """Print an instant's UTC wall clock with ``pattern``."""
    return F.date_format(utc_wall_clock(ts), pattern)



def norm_status(c: Column | str) -> Column:
    """Status text trimmed of spaces and upper-cased."""
    return F.upper(F.trim(col_of(c)))


def sha256_text(c: Column | str) -> Column:
    """Lower-case hex SHA-256 of the value's text (NULL stays NULL)."""
    return F.sha2(col_of(c).cast("string"), 256)


def md5_bucket(c: Column | str) -> Column:
    """First 8 hex digits of MD5 of the value's text, as an unsigned 32-bit number."""
    return F.conv(F.substring(F.md5(col_of(c).cast("string")), 1, 8), 16, 10).cast("bigint")


def period_yyyymm(d: Column | str) -> Column:
    return F.date_format(col_of(d), "yyyyMM")


def period_yyyy0mm(d: Column | str) -> Column:
    d = col_of(d)
    return F.concat(F.date_format(d, "yyyy"), F.lpad(F.month(d).cast("string"), 3, "0"))
