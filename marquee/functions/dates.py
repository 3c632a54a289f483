"""Date and time expressions.

Wall-clock text is turned into instants with ``try_make_timestamp`` and an
explicit zone, which makes the result independent of the session time zone:
a time inside a daylight-saving gap moves forward by the gap and an ambiguous
autumn time takes the earlier instant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DASHED = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"
SLASHED = r"^([0-9]{4})/([0-9]{2})/([0-9]{2}) ([0-9]{2}):([0-9]{2})(:([0-9]{2}))?\z"
SERIAL = r"^[0-9]+(\.[0-9]*)?\z|^\.[0-9]+\z"

# Spreadsheet serial day 0, and the first serial day past 9999-12-31.
SERIAL_EPOCH = "1899-12-30"
SERIAL_LIMIT = 2958466
_DAY_US = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _fields(text: Column) -> list[Column]:
    """Year, month, day, hour, minute and seconds of text already matched by DASHED or SLASHED.

    Both shapes are fixed-width, so the fields sit at fixed positions.
    """
    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    seconds = F.when(F.length(text) == 19, part(18, 2)).otherwise(F.lit(0))
    return [part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), seconds.cast("decimal(8,6)")]


def _from_pattern(text: Column, pattern: str, tz: str) -> Column:
    return F.when(text.rlike(pattern), F.try_make_timestamp(*_fields(text), F.lit(tz)))


def _from_serial(text: Column, tz: str) -> Column:
    days = text.try_cast("double")
    ok = text.rlike(SERIAL) & (days < SERIAL_LIMIT)
    total_us = F.when(ok, F.round(days * _DAY_US)).cast("bigint")
    whole_days = F.floor(total_us / _DAY_US).cast("int")
    rem_us = total_us - whole_days.cast("bigint") * _DAY_US
    day = F.date_add(F.lit(SERIAL_EPOCH).cast("date"), whole_days)
    hour = (rem_us / 3_600_000_000).cast("int")
    minute = ((rem_us % 3_600_000_000) / 60_000_000).cast("int")
    second = ((rem_us % 60_000_000) / F.lit(1_000_000)).cast("decimal(8,6)")
    return F.when(ok, F.try_make_timestamp(
        F.year(day), F.month(day), F.dayofmonth(day), hour, minute, second, F.lit(tz)))


def parse_local_timestamp(c, tz: str = "Europe/Berlin") -> Column:
    """Read wall-clock text in zone ``tz`` as an instant (TIMESTAMP).

    Accepts ``yyyy-MM-dd HH:mm:ss``, ``yyyy/MM/dd HH:mm[:ss]`` and spreadsheet
    serial days counted from 1899-12-30 00:00.  Anything else gives NULL.
    """
    text = _col(c)
    return F.coalesce(
        _from_pattern(text, DASHED, tz),
        _from_pattern(text, SLASHED, tz),
        _from_serial(text, tz),
    )


def local_day(c) -> Column:
    """Calendar day of wall-clock text in any accepted shape (the local day, whatever the zone)."""
    text = _col(c)
    dashed_or_slashed = F.when(text.rlike(DASHED) | text.rlike(SLASHED), F.try_make_timestamp_ntz(*_fields(text)))
    days = text.try_cast("double")
    serial = F.when(text.rlike(SERIAL) & (days < SERIAL_LIMIT),
                    F.date_add(F.lit(SERIAL_EPOCH).cast("date"),
                               F.floor(F.round(days * _DAY_US) / _DAY_US).cast("int")))
    return F.coalesce(F.to_date(dashed_or_slashed), serial)


def readable_local_timestamp(c) -> Column:
    """True when the text has one of the accepted date shapes."""
    text = _col(c)
    return text.rlike(DASHED) | text.rlike(SLASHED) | text.rlike(SERIAL)


def shift_date(c, days: int = 1) -> Column:
    """Calendar date of a timestamp moved by whole days."""
    return F.date_add(F.to_date(_col(c)), days)


def export_label(owner: str, start, end, prefix: str = "visits") -> Column:
    """File name ``{prefix}_{owner}_{yyyyMMdd}_{yyyyMMdd}.csv`` for a report period."""
    return F.format_string(f"{prefix}_%s_%s_%s.csv", F.lit(owner),
                           F.date_format(_col(start), "yyyyMMdd"),
                           F.date_format(_col(end), "yyyyMMdd"))
