"""Typed literals that do not depend on the session or machine time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_lit(value) -> Column:
    """A ``timestamp_ntz`` literal from a datetime, date or ISO text."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        text = value.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def date_lit(value) -> Column:
    """A ``date`` literal from a datetime, date or ISO text."""
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(str(value)).cast("date")


def clock_seconds(ts: Column) -> Column:
    """Seconds (with fractions) of a ``timestamp_ntz`` since 1970, as its clock shows them in any session time zone."""
    days = F.datediff(F.to_date(ts), date_lit("1970-01-01")).cast("bigint")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.extract(F.lit("SECOND"), ts)


def literal(value) -> Column:
    """A literal of the value's natural Spark type; datetimes become ``timestamp_ntz``."""
    if isinstance(value, dt.datetime):
        return ts_lit(value)
    if isinstance(value, dt.date):
        return date_lit(value)
    return F.lit(value)
