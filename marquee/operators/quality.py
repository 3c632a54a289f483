"""Data-quality profiles and validation reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import encoding_class, fits_charset

# Target character sets and the first code point each cannot hold (None: any valid text).
CHARSETS = [("US-ASCII", 0x80), ("ISO-8859-1", 0x100), ("UTF-8", None)]


def encoding_profile(df: DataFrame, column: str) -> DataFrame:
    """Rows, bytes, characters and a hex sample per encoding class of a text column."""
    text = F.col(column)
    cls = encoding_class(text)
    chars = F.when(text.isNull(), 0).when(~F.is_valid_utf8(text), F.octet_length(text)).otherwise(F.char_length(text))
    profiled = df.select(cls.alias("class"), F.coalesce(F.octet_length(text), F.lit(0)).alias("_bytes"),
                         chars.alias("_chars"), text.alias("_value"))
    return profiled.groupBy("class").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("_bytes").cast("long").alias("bytes"),
        F.sum("_chars").cast("long").alias("chars"),
        F.lower(F.hex(F.min(F.col("_value").cast("binary")))).alias("sample_hex"),
    )


def charset_audit(df: DataFrame, column: str) -> DataFrame:
    """How many non-NULL values of a text column each target character set can hold."""
    text = F.col(column)
    counts = df.where(text.isNotNull()).agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(fits_charset(text, bound)).alias(f"_n{i}") for i, (_, bound) in enumerate(CHARSETS)],
    )
    stacked = ", ".join(f"'{name}', _n{i}" for i, (name, _) in enumerate(CHARSETS))
    return counts.selectExpr(f"stack({len(CHARSETS)}, {stacked}) as (charset, rows)", "total")


def foreign_key_report(relations: list[tuple[str, DataFrame, str, str, DataFrame, str]]) -> DataFrame:
    """Per foreign key: child rows, NULL references and references matching no parent row.

    ``relations`` holds (child name, child frame, column, parent name, parent frame, column).
    Child rows are counted per key before the join, so a popular or missing key is one row there.
    Parent keys are de-duplicated before the join so a parent with several rows
    per key (versions) cannot multiply child rows.
    """
    parts = []
    for child_name, child, column, parent_name, parent, parent_column in relations:
        keys = parent.select(F.col(parent_column).alias("_parent_key")).distinct()
        refs = child.groupBy(F.col(column).alias("_ref")).agg(F.count(F.lit(1)).alias("_rows"))
        joined = refs.join(keys, F.col("_ref") == F.col("_parent_key"), "left")
        rows = lambda which: F.coalesce(F.sum(F.when(which, F.col("_rows"))), F.lit(0))
        parts.append(joined.agg(
            rows(F.lit(True)).alias("child_rows"),
            rows(F.col("_ref").isNull()).alias("null_refs"),
            rows(F.col("_ref").isNotNull() & F.col("_parent_key").isNull()).alias("orphan_refs"),
        ).select(F.lit(f"{child_name}.{column}->{parent_name}.{parent_column}").alias("relation"),
                 "child_rows", "null_refs", "orphan_refs"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def failing_columns(df: DataFrame, cleaned: dict) -> F.Column:
    """Sorted names of columns whose raw cell is present but cleans to NULL."""
    flags = [F.when(F.col(name).isNotNull() & expr.isNull(), F.lit(name)) for name, expr in cleaned.items()]
    return F.array_sort(F.filter(F.array(*flags), lambda x: x.isNotNull()))
