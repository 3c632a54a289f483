"""Landed data, partitioned by day, read over an inclusive date range with only the needed columns.

``land_by_day`` adds a partition column named after the timestamp column (``ts_day`` for ``ts``).  Reading a range
filters on it where it is there, so only the folders of those days are listed and read; other tables are filtered
by the timestamp alone.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _day(value) -> datetime.date:
    return value if isinstance(value, datetime.date) else datetime.date.fromisoformat(str(value))


def yesterday(today: datetime.date | None = None) -> datetime.date:
    """The day before ``today`` (default: the current date)."""
    return (today or datetime.date.today()) - datetime.timedelta(days=1)


def _wall_clock(value: datetime.datetime, kind: str):
    """A literal of ``kind`` from wall-clock text, independent of any time zone setting."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast(kind)


def land_by_day(df: DataFrame, ts: str, folder: str) -> DataFrame:
    """Write rows under ``folder``, partitioned by the calendar date of ``ts``, and return the landed table.

    The rows of a day are brought together, a busy day over several tasks, so a day has few files.
    """
    landed = df.withColumn(f"{ts}_day", F.to_date(ts))
    landed.hint("rebalance", f"{ts}_day").write.partitionBy(f"{ts}_day").parquet(folder)
    return df.sparkSession.read.schema(landed.schema).parquet(folder)


def _bounded(df: DataFrame, ts: str, lo: datetime.datetime, hi: datetime.datetime | None) -> DataFrame:
    """Rows with ``lo <= ts < hi``; the same bounds on the partition column leave other days' folders unread."""
    kind, day = df.schema[ts].dataType.simpleString(), f"{ts}_day"
    kept = F.col(ts) >= _wall_clock(lo, kind)
    if hi is not None:
        kept &= F.col(ts) < _wall_clock(hi, kind)
    if day in df.columns:
        kept &= F.col(day) >= F.lit(lo.date())
        if hi is not None:
            kept &= F.col(day) <= F.lit((hi - datetime.timedelta(microseconds=1)).date())
    return df.where(kept)


def between_days(df: DataFrame, ts: str, start, end, margin_seconds: int = 0) -> DataFrame:
    """Rows whose ``ts`` calendar date lies in [start, end] (optionally widened before start).

    The bounds are plain comparisons on the column, so they reach the Parquet scan as pushed filters.
    """
    lo = datetime.datetime.combine(_day(start), datetime.time()) - datetime.timedelta(seconds=margin_seconds)
    return _bounded(df, ts, lo, datetime.datetime.combine(_day(end) + datetime.timedelta(days=1), datetime.time()))


def read_range(df: DataFrame, ts: str, columns: list[str], start=None, end=None) -> DataFrame:
    """Select ``columns`` of rows in the inclusive date range; by default yesterday only."""
    start = _day(start) if start is not None else yesterday()
    end = _day(end) if end is not None else start
    return between_days(df, ts, start, end).select(*columns)
