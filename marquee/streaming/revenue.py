"""Continuous revenue ingest: workbook rows arriving as a stream, cleaned and appended exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marquee.plans.revenue import ingest_frame
from marquee.sources.tables import SCHEMAS
from marquee.streaming.landing import write_batch


def revenue_stream(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                   files_per_trigger: int | None = None):
    """Start the ingest stream over the folder ``source``; each micro-batch is cleaned like a batch
    load and written once."""
    reader = spark.readStream.schema(StructType.fromDDL(SCHEMAS["revenue_raw"]))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)

    def append(batch: DataFrame, batch_id: int) -> None:
        write_batch(ingest_frame(batch), table_path, batch_id)

    return (reader.parquet(source).writeStream.foreachBatch(append)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_revenue_table(spark: SparkSession, table_path: str, columns: list[str]) -> DataFrame:
    """The streamed revenue table without its batch column."""
    return spark.read.parquet(table_path).select(*columns)
