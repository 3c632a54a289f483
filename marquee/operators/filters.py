"""Row filters: cutoffs and NULL-safe negated membership."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def since(df: DataFrame, column: str, cutoff: str) -> DataFrame:
    """Rows with ``column >= cutoff``; NULL drops out.  The predicate reaches the scan."""
    return df.where(F.col(column) >= F.lit(cutoff).cast(df.schema[column].dataType))


def not_in(c, values) -> Column:
    """Negated membership that never returns NULL; a NULL value matches a NULL member."""
    values = list(values)
    members = [v for v in values if v is not None]
    has_null = len(members) != len(values)
    outside = ~_col(c).isin(members) if members else F.lit(True)
    return F.when(_col(c).isNull(), F.lit(not has_null)).otherwise(outside)


def filter_not_in(df: DataFrame, column: str, values) -> DataFrame:
    """Rows whose ``column`` is not among ``values`` (NULL-safe, see :func:`not_in`)."""
    return df.where(not_in(column, values))


def anti_join(df: DataFrame, other: DataFrame, left: str, right: str) -> DataFrame:
    """Rows of ``df`` whose ``left`` value matches no ``right`` value; NULL matches NULL.

    For value sets as large as a table: a shuffle (or, for a small side,
    broadcast) anti join instead of an IN list.
    """
    keys = other.select(F.col(right).alias("_anti_key"))
    return df.join(keys, df[left].eqNullSafe(keys["_anti_key"]), "left_anti")
