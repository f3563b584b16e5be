"""Calendar helpers for report buckets and compact export dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quarter_label(date: Column | str) -> Column:
    """'Q1' for January to March through 'Q4' for October to December."""
    return F.concat(F.lit("Q"), F.quarter(_col(date)).cast("string"))


def year_of(date: Column | str) -> Column:
    """Calendar year as bigint."""
    return F.year(_col(date)).cast("bigint")


def month_name(date: Column | str) -> Column:
    """Full English month name such as 'January'."""
    return F.date_format(_col(date), "MMMM")


def parse_compact_date(text: Column | str) -> Column:
    """Parse an eight-digit ``yyyyMMdd`` text into a date; null if it is not a real date."""
    text = _col(text)
    return F.when(
        text.rlike(r"\A[0-9]{8}\z"),
        F.try_to_timestamp(text, F.lit("yyyyMMdd")).cast("date"),
    )


def utc_date(moment: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(moment)) / F.lit(86400)).cast("int"))
