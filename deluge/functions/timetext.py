"""Column expressions for request time texts and event labels.

A request text names either a calendar day ``yyyy-MM-dd`` or an instant
``yyyy-MM-dd HH:mm:ss``; anything else is invalid.  Labels name the
snapshot an event produces: ``yyyyMMdd`` for days, ``yyyyMMddHHmmss`` for
instants.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_RE = r"^\d{4}-\d{2}-\d{2}$"
INSTANT_RE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def normalize_request(text: Column, collapse_spaces: bool = False) -> Column:
    """Trim, turn '/' into '-', and optionally squeeze runs of white space to one space."""
    t = F.translate(F.trim(text), "/", "-")
    if collapse_spaces:
        t = F.regexp_replace(t, r"\s+", " ")
    return t


def parse_day(text: Column) -> Column:
    """The day of a strict ``yyyy-MM-dd`` text, else null."""
    return F.when(text.rlike(DAY_RE), F.try_to_date(text, "yyyy-MM-dd"))


def parse_instant(text: Column) -> Column:
    """The instant of a strict ``yyyy-MM-dd HH:mm:ss`` text as timestamp_ntz, else null."""
    part = lambda a, b: F.substring(text, a, b).cast("int")
    return F.when(text.rlike(INSTANT_RE), F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)))


def request_kind(text: Column) -> Column:
    """'date', 'datetime' or 'invalid' for a normalised request text."""
    return (F.when(parse_day(text).isNotNull(), F.lit("date"))
            .when(parse_instant(text).isNotNull(), F.lit("datetime"))
            .otherwise(F.lit("invalid")))


def with_request_fields(df, text_col: str = "request", collapse_spaces: bool = False):
    """Add ``kind``, ``day`` (date of the request), ``instant`` (null for days) and ``event_label``."""
    norm = F.col("_norm")
    return (df.withColumn("_norm", normalize_request(F.col(text_col), collapse_spaces))
            .withColumn("kind", request_kind(norm))
            .withColumn("instant", parse_instant(norm))
            .withColumn("day", F.coalesce(parse_day(norm), F.to_date(F.col("instant"))))
            .withColumn("event_label",
                        F.when(F.col("kind") == "date", F.date_format(F.col("day"), "yyyyMMdd"))
                        .when(F.col("kind") == "datetime", F.date_format(F.col("instant"), "yyyyMMddHHmmss")))
            .drop("_norm"))


def day_start(day: Column) -> Column:
    """Midnight at the start of a date, as timestamp_ntz."""
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), F.lit(0), F.lit(0), F.lit(0))


def add_hours(ts: Column, hours: Column) -> Column:
    return ts + F.make_interval(hours=hours)


def add_days(ts: Column, days: Column) -> Column:
    return ts + F.make_interval(days=days)
