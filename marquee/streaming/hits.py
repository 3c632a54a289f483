"""Streams of web-tracking hits: resent-hit removal, delay monitoring and live visit metrics.

Hits arrive in ``received`` order and a resent copy can arrive days after the
first.  Each micro-batch keeps the earliest copy of every hit it holds and
drops hits already landed by earlier batches; the lookup only reads the landed
partitions of the batch's hit dates (a copy has the same ``ts``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from marquee.session import stored
from marquee.operators.sessions import first_arrivals, sessionize, visit_metrics
from marquee.sources.tables import SCHEMAS
from marquee.streaming.landing import ensure_dataset, read_landed, write_batch

LATE_AFTER_SECONDS = 3600


def hit_schema() -> StructType:
    """Declared schema of a tracking hit."""
    return StructType.fromDDL(SCHEMAS["web_hits"])


def landed_schema() -> StructType:
    """Schema of landed hits: the hit, its date partition and the batch that landed it."""
    return StructType(hit_schema().fields + [StructField("date", DateType()), StructField("batch_id", LongType())])


def read_hit_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """Hits landing as Parquet files in the folder ``source``."""
    reader = spark.readStream.schema(hit_schema())
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def land_first_arrivals(batch: DataFrame, batch_id: int, landed: str) -> DataFrame:
    """Land the hits of ``batch`` not landed before; returns the newly landed hits."""
    spark = batch.sparkSession
    fresh = first_arrivals(batch).withColumn("date", F.to_date("ts"))
    days = [r[0] for r in batch.select(F.to_date("ts")).distinct().collect()]  # before the copies are compared: only ts is read
    earlier = (read_landed(spark, landed, landed_schema())
               .where(F.col("date").isin(days) & (F.col("batch_id") < batch_id))
               .select("hit_id"))
    new = fresh.join(earlier, "hit_id", "left_anti")
    write_batch(new, landed, batch_id, ["date"])
    return read_landed(spark, landed, landed_schema()).where(F.col("batch_id") == batch_id)


def dedup_hits(spark: SparkSession, source: str, landed: str, checkpoint: str,
               files_per_trigger: int | None = None):
    """Start the resent-hit removal stream; returns the query (runs until the source is drained)."""
    ensure_dataset(spark, landed, landed_schema())

    def land(batch: DataFrame, batch_id: int) -> None:
        land_first_arrivals(batch, batch_id, landed)

    return (read_hit_stream(spark, source, files_per_trigger).writeStream
            .foreachBatch(land).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_first_arrivals(spark: SparkSession, landed: str) -> DataFrame:
    """The landed first arrival of every hit."""
    return read_landed(spark, landed, landed_schema()).select(*hit_schema().fieldNames())


def delay_by_day(hits: DataFrame) -> DataFrame:
    """Per ts date: hits, those received more than an hour late, and the largest delay in seconds."""
    delay = F.timestamp_diff("SECOND", F.col("ts"), F.col("received"))
    return hits.groupBy(F.to_date("ts").alias("date")).agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(F.col("received") > F.col("ts") + F.expr(f"INTERVAL {LATE_AFTER_SECONDS} SECONDS")).alias("late"),
        F.max(delay).alias("max_delay_s"),
    )


def late_hit_monitor(spark: SparkSession, source: str, landed: str, report: str, checkpoint: str,
                     files_per_trigger: int | None = None):
    """Keep a per-day delay report current: each batch lands new hits and rewrites only its days."""
    ensure_dataset(spark, landed, landed_schema())

    def update(batch: DataFrame, batch_id: int) -> None:
        new = land_first_arrivals(batch, batch_id, landed)
        days = [r[0] for r in new.select("date").distinct().collect()]
        if not days:
            return
        hits = read_landed(spark, landed, landed_schema()).where(F.col("date").isin(days))
        (delay_by_day(hits).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("date").parquet(report))

    return (read_hit_stream(spark, source, files_per_trigger).writeStream
            .foreachBatch(update).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_delay_report(spark: SparkSession, report: str) -> DataFrame:
    """The current per-day delay report."""
    return (spark.read.schema("hits bigint, late bigint, max_delay_s bigint, date date").parquet(report)
            .select("date", "hits", "late", "max_delay_s"))


SESSION_DDL = ("user_id bigint, start_ts timestamp_ntz, start_hit_id bigint, pagePath string, source string, "
               "medium string, region string, city string, country string, hits bigint, pageviews bigint, "
               "end_ts timestamp_ntz, date date, batch_id bigint")
REPORT_DDL = ("date date, landingPagePath string, medium string, sourceMedium string, region string, city string, "
              "country string, users bigint, sessions bigint, pageviews bigint, bounceRate double, batch_id bigint")
MANIFEST_DDL = "date date, batch_id bigint"
GAP_SECONDS = 1800


def _newest(df: DataFrame, manifest: DataFrame, before: int | None = None) -> DataFrame:
    """Rows of the newest version of every date, as recorded in the manifest (optionally before a batch)."""
    if before is not None:
        manifest = manifest.where(F.col("batch_id") < before)
    newest = manifest.groupBy("date").agg(F.max("batch_id").alias("batch_id"))
    return df.join(newest, ["date", "batch_id"], "left_semi")


def update_visit_metrics(new: DataFrame, batch_id: int, landed: str, sessions_path: str, report: str,
                         manifest_path: str) -> None:
    """Fold the newly landed hits ``new`` of one micro-batch into the sessions and the report.

    Only users with new hits are re-sessionized, and only from the start of
    their first session a new hit can join (one ending less than the gap before
    the user's earliest new hit), since earlier session boundaries cannot
    change.  The start dates of replaced and rebuilt sessions are rewritten as a
    new version, for sessions and report alike; the manifest, written last,
    names the versions readers should use.
    """
    spark = new.sparkSession
    gap = F.expr(f"INTERVAL {GAP_SECONDS} SECONDS")
    manifest = spark.read.schema(MANIFEST_DDL).parquet(manifest_path)
    sessions_now = _newest(spark.read.schema(SESSION_DDL).parquet(sessions_path), manifest, batch_id).drop("batch_id")

    first_new = new.agg(F.min("ts")).first()[0]
    if first_new is None:
        return
    # Sessions that ended more than a gap before the earliest new hit cannot change; the bound
    # lets the Parquet reader skip their row groups.
    reachable = sessions_now.where(
        F.col("end_ts") >= F.lit(first_new.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz") - gap)
    touched = new.groupBy("user_id").agg(F.min("ts").alias("_firstNew"))
    open_sessions = (reachable.join(touched, "user_id")
                     .where(F.col("end_ts") >= F.col("_firstNew") - gap)
                     .groupBy("user_id").agg(F.min("start_ts").alias("_openStart")))
    starts = (touched.join(open_sessions, "user_id", "left")
              .select("user_id", F.least("_firstNew", F.coalesce("_openStart", "_firstNew")).alias("_from"))
              .checkpoint())
    earliest = starts.agg(F.min("_from")).first()[0]
    if earliest is None:
        return

    hits = (read_landed(spark, landed, landed_schema())
            .where((F.col("batch_id") <= batch_id) & (F.col("date") >= F.lit(earliest.date().isoformat()).cast("date")))
            .join(starts, "user_id").where(F.col("ts") >= F.col("_from"))
            .select(*hit_schema().fieldNames()))
    rebuilt = stored(sessionize(hits, GAP_SECONDS).withColumn("date", F.to_date("start_ts")), "rebuilt-sessions")
    replaced = reachable.join(starts, "user_id").where(F.col("start_ts") >= F.col("_from"))
    days = [r[0] for r in replaced.select("date").union(rebuilt.select("date")).distinct().collect()]
    if not days:
        return

    kept = (sessions_now.where(F.col("date").isin(days)).join(starts, "user_id", "left")
            .where(F.col("_from").isNull() | (F.col("start_ts") < F.col("_from"))).drop("_from"))
    write_batch(kept.unionByName(rebuilt), sessions_path, batch_id, ["date"])
    current = spark.read.schema(SESSION_DDL).parquet(sessions_path).where(F.col("batch_id") == batch_id)
    write_batch(visit_metrics(current), report, batch_id, ["date"])
    write_batch(spark.createDataFrame([(d,) for d in days], "date date"), manifest_path, batch_id)


def live_visit_metrics(spark: SparkSession, source: str, work: str, checkpoint: str,
                       files_per_trigger: int | None = None):
    """Keep the visits metrics current from the hit stream; state lives under ``work``."""
    landed, sessions_path, report, manifest = (f"{work}/{part}" for part in ("landed", "sessions", "report", "manifest"))
    ensure_dataset(spark, landed, landed_schema())
    ensure_dataset(spark, sessions_path, StructType.fromDDL(SESSION_DDL))
    ensure_dataset(spark, report, StructType.fromDDL(REPORT_DDL))
    ensure_dataset(spark, manifest, StructType.fromDDL(MANIFEST_DDL))

    def update(batch: DataFrame, batch_id: int) -> None:
        new = land_first_arrivals(batch, batch_id, landed)
        update_visit_metrics(new, batch_id, landed, sessions_path, report, manifest)

    return (read_hit_stream(spark, source, files_per_trigger).writeStream
            .foreachBatch(update).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_visit_metrics(spark: SparkSession, work: str) -> DataFrame:
    """The current report: the newest version of every date."""
    manifest = spark.read.schema(MANIFEST_DDL).parquet(f"{work}/manifest")
    report = spark.read.schema(REPORT_DDL).parquet(f"{work}/report")
    return _newest(report, manifest).drop("batch_id")
