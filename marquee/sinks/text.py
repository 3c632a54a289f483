"""Delimited text exports and text-file copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_tsv(df: DataFrame, path: str, null_text: str = "NA") -> str:
    """Write tab-separated text with a header line.

    Missing values are written as ``null_text`` and empty strings stay empty.
    Fields holding a tab, quote or line break are double-quoted with inner
    quotes doubled; other text is written byte for byte (no trimming).
    Timestamps use ``yyyy-MM-dd HH:mm:ss``.
    """
    (df.write.mode("errorifexists")
       .option("sep", "\t").option("header", True)
       .option("nullValue", null_text).option("emptyValue", "")
       .option("quote", '"').option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
       .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
       .option("dateFormat", "yyyy-MM-dd")
       .csv(path))
    return path


def read_tsv_fields(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a written TSV back as text fields: header lines skipped, quoted fields unquoted.

    Nothing is converted: ``NA`` stays the text ``NA``, and an empty field is
    the empty string.  Quoted fields may hold tabs and line breaks.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    fields = (spark.read.schema(schema)
              .option("sep", "\t").option("header", True).option("multiLine", True)
              .option("quote", '"').option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .csv(path))
    return fields.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in columns])
