"""Grouping operators that keep whole rows or gather values.

Picking "the first row per key" is written as ``min(struct(order..., rest...))``
rather than a ``row_number`` window: the aggregate combines map-side, so a key
holding a large share of all rows is reduced in every map task before the
shuffle instead of being sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pick_row(df: DataFrame, keys, order, columns=None) -> DataFrame:
    """One row per ``keys``: the row smallest by ``order`` then the remaining columns.

    Comparison is ascending with NULL before any value, strings by code point.
    All picked columns come from the same input row.
    """
    keys = list(keys)
    order = list(order)
    if columns is None:
        columns = [c for c in df.columns if c not in keys]
    rest = [c for c in columns if c not in order]
    picked = F.min(F.struct(*[F.col(c) for c in order + rest])).alias("_picked")
    out = df.groupBy(*keys).agg(picked)
    return out.select(*keys, *[F.col(f"_picked.{c}").alias(c) for c in columns])


def keep_first(df: DataFrame, keys, order) -> DataFrame:
    """The first whole row for each key combination in ``order``; NULL keys are equal."""
    keys = list(keys)
    order = list(order)
    columns = df.columns
    rest = [c for c in columns if c not in order]
    picked = F.min(F.struct(*[F.col(c) for c in order + rest])).alias("_picked")
    grouped = df.groupBy(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)]).agg(picked)
    return grouped.select(*[F.col(f"_picked.{c}").alias(c) for c in columns])


def sorted_concat(values: Column, sep: str = ",", distinct: bool = False) -> Column:
    """Aggregate: non-NULL values sorted by code point, joined; NULL if none.

    Repeats are kept unless ``distinct`` is set.
    """
    gathered = F.array_sort(F.collect_set(values) if distinct else F.collect_list(values))
    return F.when(F.size(gathered) > 0, F.array_join(gathered, sep))


def concat_names(df: DataFrame, key: str, value: str, sep: str = ",",
                 out: str = "names", count: str = "n") -> DataFrame:
    """Per key: sorted, separator-joined non-NULL values and the number of rows."""
    return df.groupBy(key).agg(sorted_concat(F.col(value), sep).alias(out),
                               F.count(F.lit(1)).alias(count))
