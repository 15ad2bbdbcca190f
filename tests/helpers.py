"""Small hand-built raw tables for rule tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from curbside.sources.feeds import FEEDS

LOAD = dt.datetime(2024, 6, 30, 2, 0, 0)


def raw_rows(spark, feed: str, rows: list[dict]):
    """A raw table with the feed's stored schema; missing fields are NULL."""
    schema = FEEDS[feed].stored_schema
    full = []
    for r in rows:
        values = []
        for f in schema.fields:
            v = r.get(f.name, LOAD if f.name == "_ingestion_timestamp" else None)
            if isinstance(v, (int, float)) and f.dataType.typeName() == "decimal":
                v = Decimal(str(v))
            values.append(v)
        full.append(tuple(values))
    return spark.createDataFrame(full, schema)


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))
