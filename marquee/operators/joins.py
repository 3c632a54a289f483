"""Lookup joins of the ticket mart: version filters, translations and role-playing dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GERMAN = "de"


def live_versions(dim: DataFrame, stage_col: str = "stage", stage: str = "live") -> DataFrame:
    """Only the rows of the wanted stage; filter before the join so drafts never match."""
    return dim.where(F.col(stage_col) == stage)


def left_lookup(rows: DataFrame, lookup: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Left-join ``lookup`` on ``key``.

    Rows without a key find nothing.  ``spread_by``, a column of theirs, deals them over the tasks; by their key alone
    they would all meet in one.
    """
    rows = rows.withColumn("_dealt", F.when(F.col(key).isNull(), F.xxhash64(spread_by)).otherwise(F.xxhash64(key)))
    lookup = lookup.withColumn("_dealt", F.xxhash64(key))
    return rows.join(lookup, [key, "_dealt"], "left").drop("_dealt")


def attach_translation(df: DataFrame, owner_no: str, translations: DataFrame, key: str,
                       title_alias: str, locale: str = GERMAN) -> DataFrame:
    """Left-join the ``locale`` title for the owner's version number; no fallback locale."""
    titles = (translations.where(F.col("locale") == locale)
              .select(F.col(key).alias(f"_{title_alias}_key"), F.col("title").alias(title_alias)))
    return (df.join(titles, df[owner_no] == titles[f"_{title_alias}_key"], "left")
              .drop(f"_{title_alias}_key"))


def attach_role(df: DataFrame, accounts: DataFrame, fk: str, role: str, id_col: str = "id",
                name_col: str = "name") -> DataFrame:
    """Join the same account table in one role: ``{role}Name`` from the account ``fk`` points to."""
    alias = accounts.select(F.col(id_col).alias(f"_{role}_id"), F.col(name_col).alias(f"{role}Name"))
    return df.join(alias, df[fk] == alias[f"_{role}_id"], "left").drop(f"_{role}_id")
