"""Streaming jobs run over a landed table until it is drained, as a scheduled trigger would."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.sessions import REPORT_KEYS
from marquee.plans.revenue import ingest_frame
from marquee.session import run_dir
from marquee.sources.tables import read_table, table_path
from marquee.streaming import hits, revenue


def _landed(base_dir: str, name: str) -> str:
    """A table as the source of a stream, one file or a folder of files alike.

    A stream can't start from the path of a single file, but it takes a path pattern that matches only it.
    """
    return f"{table_path(base_dir, name)[:-1]}[t]"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def hits_dedup_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the hit table, keeping the first arrival of every hit; returns what was landed."""
    work = run_dir(spark, "hits-dedup")
    _run(hits.dedup_hits(spark, _landed(base_dir, "web_hits"), f"{work}/landed", f"{work}/checkpoint"))
    return hits.read_first_arrivals(spark, f"{work}/landed")


def visits_stream_late_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the hit table into the per-day delay report; returns the report."""
    work = run_dir(spark, "hit-delays")
    _run(hits.late_hit_monitor(spark, _landed(base_dir, "web_hits"), f"{work}/landed", f"{work}/report",
                               f"{work}/checkpoint"))
    return hits.read_delay_report(spark, f"{work}/report")


def visits_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the hit table into live visits metrics; returns the current report."""
    work = run_dir(spark, "visits-stream")
    _run(hits.live_visit_metrics(spark, _landed(base_dir, "web_hits"), f"{work}/state", f"{work}/checkpoint"))
    return hits.read_visit_metrics(spark, f"{work}/state").select(
        *REPORT_KEYS, "users", "sessions", "pageviews", "bounceRate")


def revenue_workbook_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the revenue rows into a cleaned revenue table, exactly once; returns the table."""
    work = run_dir(spark, "revenue-stream")
    _run(revenue.revenue_stream(spark, _landed(base_dir, "revenue_raw"), f"{work}/table", f"{work}/checkpoint"))
    columns = ingest_frame(read_table(spark, base_dir, "revenue_raw")).columns
    return revenue.read_revenue_table(spark, f"{work}/table", columns)


FIRST_ARRIVALS_SQL = "SELECT * FROM web_hits QUALIFY row_number() OVER (PARTITION BY hit_id ORDER BY received) = 1"
HIT_DELAYS_SQL = f"""
WITH h AS ({FIRST_ARRIVALS_SQL})
SELECT CAST(ts AS DATE) AS date, count(*) AS hits,
       count(*) FILTER (WHERE received > ts + INTERVAL 1 HOUR) AS late,
       max(date_sub('second', ts, received)) AS max_delay_s
FROM h GROUP BY 1
"""
