"""Strict parsers for text fields as they arrive from feeds.

Raw feeds carry every field as text. A value is only accepted in the exact
shape the feed documents; anything else becomes null instead of being
guessed at (Spark's own casts would trim blanks or accept other layouts).
All parsers are built-in column expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reading time: 'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-ddTHH:mm:ss', nothing else.
READING_TS_SHAPE = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$"
# Landing time: 'yyyy-MM-ddTHH:mm:ss.ffffff'.
INGEST_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
INGEST_TS_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}$"
# Optionally signed integer.
INT_SHAPE = r"^[+-]?\d+$"
# Plain decimal number with a decimal point (a decimal comma is rejected).
DECIMAL_SHAPE = r"^[+-]?(\d+\.?\d*|\.\d+)$"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def reading_timestamp(c) -> Column:
    """Reading time text to TIMESTAMP; only the two documented layouts parse.

    The shape check admits exactly those layouts; Spark's own string cast
    (which accepts both separators) then does the fast parse and rejects
    impossible dates.
    """
    c = _c(c)
    return F.when(c.rlike(READING_TS_SHAPE), c.try_cast("timestamp"))


def reading_minute_key(c) -> Column:
    """'yyyyMMdd_HHmm' cut from a reading time text of a valid layout.

    Equal to formatting the parsed time, without a date formatter per row;
    null when the text is not a valid reading time.
    """
    c = _c(c)
    key = F.concat(
        F.substring(c, 1, 4), F.substring(c, 6, 2), F.substring(c, 9, 2), F.lit("_"),
        F.substring(c, 12, 2), F.substring(c, 15, 2),
    )
    return F.when(reading_timestamp(c).isNotNull(), key)


def iso_t_timestamp(c) -> Column:
    """'yyyy-MM-ddTHH:mm:ss' only."""
    c = _c(c)
    return F.when(
        c.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss")),
    )


def ingest_timestamp(c) -> Column:
    """Landing time 'yyyy-MM-ddTHH:mm:ss.ffffff' to TIMESTAMP."""
    c = _c(c)
    return F.when(c.rlike(INGEST_TS_SHAPE), F.try_to_timestamp(c, F.lit(INGEST_TS_FORMAT)))


def int_text(c) -> Column:
    """Optionally signed integer text to INT; null otherwise (no trimming)."""
    c = _c(c)
    return F.when(c.rlike(INT_SHAPE), c.try_cast("int"))


def decimal_text(c) -> Column:
    """Plain decimal text to DOUBLE; a decimal comma or any other form is null."""
    c = _c(c)
    return F.when(c.rlike(DECIMAL_SHAPE), c.try_cast("double"))


def eu_date(c) -> Column:
    """'dd.MM.yyyy' to DATE."""
    c = _c(c)
    return F.when(c.rlike(r"^\d{2}\.\d{2}\.\d{4}$"), F.try_to_date(c, "dd.MM.yyyy"))


def eu_timestamp(date_text, time_text) -> Column:
    """'dd.MM.yyyy' + 'HH:mm' to TIMESTAMP."""
    d, t = _c(date_text), _c(time_text)
    return F.when(
        d.rlike(r"^\d{2}\.\d{2}\.\d{4}$") & t.rlike(r"^\d{2}:\d{2}$"),
        F.try_to_timestamp(F.concat(d, F.lit(" "), t), F.lit("dd.MM.yyyy HH:mm")),
    )


def iso_created_at(c) -> Column:
    """ISO date-time text, optional fraction, optional trailing 'Z' (UTC)."""
    c = _c(c)
    body = F.regexp_replace(c, "Z$", "")
    shape = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?$"
    return F.when(
        c.rlike(shape),
        F.coalesce(
            F.try_to_timestamp(body, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSS")),
            F.try_to_timestamp(body, F.lit("yyyy-MM-dd'T'HH:mm:ss")),
            F.try_to_timestamp(body, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSS")),
            F.try_to_timestamp(body, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSSSS][.SSSS][.SSS][.SS][.S]")),
        ),
    )


def minute_key(ts) -> Column:
    """Reading time as 'yyyyMMdd_HHmm', the time half of a merge key."""
    return F.date_format(_c(ts), "yyyyMMdd_HHmm")


def merge_key(location, ts) -> Column:
    """location + '_' + yyyyMMdd_HHmm (null when either part is null)."""
    return F.concat(_c(location), F.lit("_"), minute_key(ts))


def clean_name(c) -> Column:
    """Entity name used for grouping: lower-cased, blanks trimmed."""
    return F.lower(F.trim(_c(c)))


def iso_dow(ts) -> Column:
    """ISO day of week, 1 = Monday .. 7 = Sunday."""
    return F.weekday(_c(ts)) + 1
