"""Web-visit sessions from raw hits.

A user's hits, ordered by (ts, hit_id), form one session until a gap exceeds
the inactivity limit (a gap of exactly the limit stays in the session); there
is no midnight split.  A session takes its dimensions from its first hit.

The work is split by (user, day) rather than by user alone, so a user with a
huge share of all hits is spread over many tasks:

1. Each hit in the last ``gap`` of a day is copied, as a ghost, into the next
   day's bucket.  Within a bucket, ``lag`` then sees every predecessor that
   could be closer than the gap, which is all a session start depends on.
2. Within a bucket each hit takes the latest start at or before it, and the
   hits are summed per (user, day, session) without a new shuffle.  The sum of
   the hits before a day's first start continues the latest session of an
   earlier day, found with a window over these per-session rows, which are
   far fewer than the hits.  That window is bounded per user whatever the hit
   volume: a session start needs a gap of more than 30 minutes before it, so a
   user starts at most 49 sessions a day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.grouping import pick_row

DIMENSIONS = ["pagePath", "source", "medium", "region", "city", "country"]
REPORT_KEYS = ["date", "landingPagePath", "medium", "sourceMedium", "region", "city", "country"]


def first_arrivals(hits: DataFrame, key: str = "hit_id", arrival: str = "received") -> DataFrame:
    """One row per hit: the copy that arrived first (resent copies are dropped)."""
    columns = [c for c in hits.columns if c != key]
    return pick_row(hits, [key], [arrival], columns).select(*hits.columns)


def _gap(seconds: int) -> Column:
    return F.expr(f"INTERVAL {int(seconds)} SECONDS")


def sessionize(hits: DataFrame, gap_seconds: int = 1800, flags: tuple[str, ...] = ()) -> DataFrame:
    """One row per session: user_id, start_ts, start_hit_id, dimensions of the first hit,
    hits, pageviews and end_ts (its last hit).  ``hits`` must already hold one row per hit_id.

    ``flags`` names boolean columns of the hits; a session has those that any of its hits has."""
    any_of = [F.bool_or(flag).alias(flag) for flag in flags]
    base = hits.select("user_id", "ts", "hit_id", "is_pageview", *DIMENSIONS, *flags).withColumn("_day", F.to_date("ts"))
    next_day_start = F.date_add(F.col("_day"), 1).cast("timestamp_ntz")
    ghosts = (base.where(F.col("ts") >= next_day_start - _gap(gap_seconds))
                  .withColumn("_day", F.date_add(F.col("_day"), 1))
                  .withColumn("_ghost", F.lit(True)))
    buckets = base.withColumn("_ghost", F.lit(False)).unionByName(ghosts)

    in_day = Window.partitionBy("user_id", "_day").orderBy("ts", "hit_id")
    prev_ts = F.lag("ts").over(in_day)
    is_start = prev_ts.isNull() | (F.col("ts") > prev_ts + _gap(gap_seconds))
    start_key = F.struct(F.col("ts").alias("start_ts"), F.col("hit_id").alias("start_hit_id"),
                         *[F.col(d) for d in DIMENSIONS])
    flagged = buckets.withColumn("_start", F.when(is_start & ~F.col("_ghost"), start_key))
    running = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    assigned = (flagged.withColumn("_session", F.last("_start", ignorenulls=True).over(running))
                       .where(~F.col("_ghost")))
    # Partial sessions per (user, day): already partitioned that way, so no new shuffle.  A NULL
    # session collects the day's hits that continue a session started on an earlier day.
    parts = assigned.groupBy("user_id", "_day", "_session").agg(
        F.count(F.lit(1)).alias("hits"),
        F.sum(F.col("is_pageview").cast("long")).alias("pageviews"),
        F.max("ts").alias("end_ts"), *any_of,
    )
    earlier = (Window.partitionBy("user_id").orderBy(F.col("_day"), F.col("_session").asc_nulls_first())
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    located = parts.withColumn("_session", F.coalesce("_session", F.last("_session", ignorenulls=True).over(earlier)))
    sessions = located.groupBy("user_id", "_session").agg(
        F.sum("hits").alias("hits"),
        F.sum("pageviews").alias("pageviews"),
        F.max("end_ts").alias("end_ts"), *any_of,
    )
    return sessions.select("user_id", "_session.*", "hits", "pageviews", "end_ts", *flags)


def continued(sessions: DataFrame, hits: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """What later hits add to sessions that were still open: the sessions with these hits alone, others left out.

    ``sessions`` holds at most one row per user; ``hits`` are all later than the sessions' last hits.
    """
    mark = -(2**63)  # stands for a session's last hit
    marks = sessions.select("user_id", F.col("end_ts").alias("ts"), F.lit(mark).cast("bigint").alias("hit_id"), F.lit(False).alias("is_pageview"))
    later = first_arrivals(hits.join(sessions.select("user_id"), "user_id", "left_semi"))
    more = (sessionize(later.unionByName(marks, allowMissingColumns=True), gap_seconds)
            .where((F.col("start_hit_id") == mark) & (F.col("hits") > 1))
            .select("user_id", (F.col("hits") - 1).alias("hits"), "pageviews", "end_ts"))
    return sessions.drop("hits", "pageviews", "end_ts").join(more, "user_id").select(*sessions.columns)


def report_dimensions(sessions: DataFrame) -> DataFrame:
    """Session rows with the report's dimension columns (landing page, source/medium, place)."""
    return sessions.select(
        F.to_date("start_ts").alias("date"),
        F.col("pagePath").alias("landingPagePath"),
        "medium",
        F.concat(F.col("source"), F.lit(" / "), F.col("medium")).alias("sourceMedium"),
        "region", "city", "country", "user_id", "hits", "pageviews",
    )


def visit_metrics(sessions: DataFrame) -> DataFrame:
    """Users, sessions, pageviews and bounce rate per start date and dimension combination."""
    rows = report_dimensions(sessions)
    return rows.groupBy(*REPORT_KEYS).agg(
        F.count_distinct("user_id").alias("users"),
        F.count(F.lit(1)).alias("sessions"),
        F.sum("pageviews").alias("pageviews"),
        (F.sum((F.col("hits") == 1).cast("long")) * 100.0 / F.count(F.lit(1))).alias("bounceRate"),
    )
