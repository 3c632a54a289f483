"""Exactly-once landing of micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def ensure_dataset(spark: SparkSession, path: str, schema: StructType) -> None:
    """Create an empty Parquet dataset at ``path`` if nothing is there yet (appending nothing)."""
    spark.createDataFrame([], schema).write.mode("append").parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch, replacing any output an earlier attempt of the same batch left."""
    out = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(*((partition_by or []) + ["batch_id"])).parquet(path))


def read_landed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A landed dataset with its schema."""
    return spark.read.schema(schema).parquet(path)
