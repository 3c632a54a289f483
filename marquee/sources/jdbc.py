"""Parallel extraction of the ticketing tables from the relational order database.

Each table is read with Spark's JDBC source, split into ``num_partitions``
range reads on its numeric key, and typed with the table's declared schema
(``customSchema``), so the mart never depends on driver-side type guessing.
Filters and column selections on the returned frames are pushed into the
database queries.  Connection settings come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.tables import SCHEMAS, TICKETING_TABLES

# Numeric key each table is split on for parallel range reads.
PARTITION_KEYS = {
    "app_tickets": "id",
    "app_order_ticket_references": "ticketId",
    "app_order_items": "no",
    "app_orders": "no",
    "co_contacts": "id",
    "app_order_item_adjustments": "orderItemId",
    "app_order_promotion_references": "orderItemId",
    "app_promotions": "id",
    "ae_shows": "id",
}


def _options(url: str, properties: dict[str, str] | None) -> dict[str, str]:
    return {"url": url, **(properties or {})}


def key_bounds(spark: SparkSession, url: str, table: str, key: str,
               properties: dict[str, str] | None = None) -> tuple[int | None, int | None]:
    """Smallest and largest key, computed by the database (one tiny pushed-down query)."""
    row = (spark.read.format("jdbc").options(**_options(url, properties))
           .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}").load().first())
    return (None, None) if row is None else (row[0], row[1])


def read_jdbc_table(spark: SparkSession, url: str, table: str, num_partitions: int = 64,
                    properties: dict[str, str] | None = None, fetch_size: int = 10000) -> DataFrame:
    """Read one ticketing table in ``num_partitions`` parallel range scans with its declared schema."""
    key = PARTITION_KEYS[table]
    reader = (spark.read.format("jdbc").options(**_options(url, properties))
              .option("dbtable", table).option("fetchsize", fetch_size)
              .option("customSchema", SCHEMAS[table]))
    lo, hi = key_bounds(spark, url, table, key, properties)
    if lo is not None and hi is not None and hi > lo and num_partitions > 1:
        reader = (reader.option("partitionColumn", key).option("lowerBound", lo)
                  .option("upperBound", hi + 1).option("numPartitions", num_partitions))
    df = reader.load()
    return df.select(*[F.col(c).cast(t) for c, t in
                       (field.split(" ", 1) for field in SCHEMAS[table].split(", "))])


def read_ticketing_database(spark: SparkSession, url: str, num_partitions: int = 64,
                            properties: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """The nine tables the ticket mart reads, ready for :func:`marquee.plans.ticket_mart.ticket_mart`."""
    return {name: read_jdbc_table(spark, url, name, num_partitions, properties) for name in TICKETING_TABLES}
