"""Dates and times: purchase timestamps, ``MM/yyyy`` card months, expiry, month names."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cardlake.session import session_is_utc

EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
CARD_MONTH_FORMAT = "MM/yyyy"
# Two-digit month 01-12, slash, four-digit year.
CARD_MONTH_PATTERN = r"^(0[1-9]|1[0-2])/[0-9]{4}$"

# Month abbreviations for birth months 1 to 12.
MONTH_NAMES = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_date(c: Column | str) -> Column:
    """The calendar date of ``yyyy-MM-dd HH:mm:ss`` text; unreadable text gives NULL."""
    text = _col(c)
    return F.when(text.rlike(EVENT_TIME_PATTERN), text.try_cast("timestamp_ntz").cast("date"))


def event_time_utc(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text read as a UTC time in any session time zone; unreadable text gives NULL."""
    text = _col(c)
    return F.when(text.rlike(EVENT_TIME_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp"))


def _card_month(c: Column | str) -> Column:
    text = _col(c)
    return F.when(text.rlike(CARD_MONTH_PATTERN), F.try_to_date(text, CARD_MONTH_FORMAT))


def month_end(c: Column | str) -> Column:
    """``MM/yyyy`` -> last day of that month; other text gives NULL."""
    return F.last_day(_card_month(c))


def month_start(c: Column | str) -> Column:
    """``MM/yyyy`` -> first day of that month; other text gives NULL."""
    return _card_month(c)


def expiry_flag(expires: Column | str, as_of: dt.date | str | Column | None = None) -> Column:
    """True when the expiry date is strictly before ``as_of`` (default today); NULL gives false."""
    if as_of is None:
        cutoff = F.current_date()
    elif isinstance(as_of, Column):
        cutoff = as_of
    else:
        cutoff = F.lit(as_of).cast("date")
    return F.coalesce(_col(expires) < cutoff, F.lit(False))


def month_name(c: Column | str) -> Column:
    """Birth month 1-12 -> ``JAN``..``DEC``; any other value gives NULL."""
    pairs = [x for i, name in enumerate(MONTH_NAMES, start=1) for x in (F.lit(i), F.lit(name))]
    return F.try_element_at(F.create_map(*pairs), _col(c))


def utc_date(c: Column | str, spark: SparkSession | None = None) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    ts = _col(c)
    spark = spark or SparkSession.getActiveSession()
    if spark is not None and not session_is_utc(spark):
        ts = F.to_utc_timestamp(ts, spark.conf.get("spark.sql.session.timeZone"))
    return F.to_date(ts)
