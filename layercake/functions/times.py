"""Load stamps and calendar days."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def load_stamp(load_time: datetime | None = None) -> Column:
    """One wall-clock value for every row of a load, as TIMESTAMP_NTZ.

    A caller passes ``load_time`` so that every table of a run carries the same
    stamp; without it the local time at the start of the query is used.
    """
    if load_time is None:
        return F.localtimestamp()
    text = load_time.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp_ntz(F.lit(text))


def to_day(c: Column | str) -> Column:
    """Calendar date of a timestamp (drops the time of day)."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("date")
