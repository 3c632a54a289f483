"""Daily visits reports from raw web-tracking hits.

Resent hits are dropped first (one row per hit id), then hits become sessions
(:mod:`marquee.operators.sessions`) and sessions are aggregated per start date
and dimension combination.  Reports for a date range read the hits of its days
and of the 30 minutes before them, on which it depends whether a hit starts a
session.  Sessions still open at the end are followed into the next days.
"""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.dates import export_label, shift_date
from marquee.operators.reshape import split_columns
from marquee.operators.sessions import REPORT_KEYS, continued, first_arrivals, report_dimensions, sessionize, visit_metrics
from marquee.session import run_dir, stored
from marquee.sinks.text import write_tsv
from marquee.sources.date_range import between_days, read_range
from marquee.sources.tables import read_table

GAP_SECONDS = 1800
OWNER = "web"
DATE_SHIFT_DAYS = 1
EXPORT_START = "2022-07-01"
EXPORT_END = "2022-07-31"
RANGE_START = "2022-07-01"
RANGE_END = "2022-07-07"
TOP_PAGES = 10
PATH_PARTS = 10

REPORT_COLUMNS = REPORT_KEYS + ["users", "sessions", "pageviews", "bounceRate"]
EXPORTED_COLUMNS = REPORT_COLUMNS + ["owner"]


def hit_sessions(hits: DataFrame) -> DataFrame:
    """Sessions of the de-duplicated hits."""
    return sessionize(first_arrivals(hits), GAP_SECONDS)


def sessions_between(hits: DataFrame, start, end) -> DataFrame:
    """The sessions that start on the days [start, end], with all their hits.

    After the last day only the hits of users whose session may go on are read, a day at a time, until no
    session is open.  So a report on old days does not read everything that came later.
    """
    day = datetime.date.fromisoformat(str(end))
    found = hit_sessions(between_days(hits, "ts", start, end, GAP_SECONDS))
    found = stored(found.where(F.to_date("start_ts") >= F.lit(str(start)).cast("date")), "visit-sessions")
    parts = [found]
    while True:
        day += datetime.timedelta(days=1)
        limit = datetime.datetime.combine(day, datetime.time()) - datetime.timedelta(seconds=GAP_SECONDS)
        still_open = parts[-1].where(F.col("end_ts") >= F.lit(str(limit)).cast("timestamp_ntz"))
        if still_open.isEmpty():
            break
        parts.append(stored(continued(still_open, between_days(hits, "ts", day, day), GAP_SECONDS), "continued-sessions"))
    if len(parts) == 1:
        return found
    added = reduce(DataFrame.unionByName, parts[1:]).groupBy("user_id", "start_ts").agg(
        F.sum("hits").alias("more_hits"), F.sum("pageviews").alias("more_pageviews"), F.max("end_ts").alias("last_ts"))
    return found.join(added, ["user_id", "start_ts"], "left").select(
        *(c for c in found.columns if c not in ("hits", "pageviews", "end_ts")),
        (F.col("hits") + F.coalesce("more_hits", F.lit(0))).alias("hits"),
        (F.col("pageviews") + F.coalesce("more_pageviews", F.lit(0))).alias("pageviews"),
        F.coalesce("last_ts", "end_ts").alias("end_ts"))


def visits_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users, sessions, pageviews and bounce rate per session start date and dimensions, over all hits."""
    return visit_metrics(hit_sessions(read_table(spark, base_dir, "web_hits"))).select(*REPORT_COLUMNS)


def report_for_days(hits: DataFrame, start, end, owner: str = OWNER, shift_days: int = DATE_SHIFT_DAYS) -> DataFrame:
    """The visits report for sessions starting in [start, end], dates shifted, owner tagged."""
    return tagged_report(sessions_between(hits, start, end), owner, shift_days)


def tagged_report(sessions: DataFrame, owner: str = OWNER, shift_days: int = DATE_SHIFT_DAYS) -> DataFrame:
    """The visits report of sessions, dates shifted, owner tagged."""
    return (visit_metrics(sessions).withColumn("date", F.date_add("date", shift_days))
            .withColumn("owner", F.lit(owner))
            .select(*EXPORTED_COLUMNS))


def export_name(owner: str, start, end) -> str:
    """Export name ``visits_{owner}_{yyyyMMdd}_{yyyyMMdd}`` of a report period."""
    s = datetime.date.fromisoformat(str(start)).strftime("%Y%m%d")
    e = datetime.date.fromisoformat(str(end)).strftime("%Y%m%d")
    return f"visits_{owner}_{s}_{e}"


def visits_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """July's visits report, written as tab-separated text with NA for missing values."""
    return export_visits(read_table(spark, base_dir, "web_hits"), run_dir(spark, "exports"), EXPORT_START, EXPORT_END)


def export_visits(hits: DataFrame, folder: str, start=None, end=None, owner: str = OWNER,
                  today: datetime.date | None = None) -> DataFrame:
    """Export the report of the days [start, end] as one tab-separated file in ``folder``; returns its rows.

    Without dates it is yesterday's report; ``today`` tells which day that is.
    """
    return export_periods(hits, folder, [{"start": start, "end": end, "owner": owner, "today": today}]).drop("file")


def export_periods(hits: DataFrame, folder: str, periods: list[dict]) -> DataFrame:
    """Export several reports, each as for :func:`export_visits`; returns all their rows with the name of their ``file``.

    Sessions are built once, over the days from the first to the last period.
    """
    wanted = []
    for asked in periods:
        yesterday = str((asked.get("today") or datetime.date.today()) - datetime.timedelta(days=1))
        start = str(asked.get("start") or asked.get("end") or yesterday)
        wanted.append((asked.get("owner") or OWNER, start, str(asked.get("end") or max(start, yesterday))))
    sessions = sessions_between(hits, min(start for _, start, _ in wanted), max(end for *_, end in wanted))
    if len(wanted) > 1:
        sessions = stored(sessions, "visit-sessions")
    parts = []
    for owner, start, end in wanted:
        own = sessions.where(F.to_date("start_ts").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
        name = export_name(owner, start, end)
        report = stored(tagged_report(own, owner), "visits-report")
        write_tsv(report.coalesce(1), f"{folder}/{name}")
        parts.append(report.select(F.lit(name).alias("file"), *EXPORTED_COLUMNS))
    return reduce(DataFrame.unionByName, parts)


def visits_export_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three exports, each to a file of its own: yesterday's, another owner's week, and a whole summer."""
    return export_periods(read_table(spark, base_dir, "web_hits"), run_dir(spark, "exports"), [
        {"today": datetime.date(2022, 7, 2)},
        {"start": "2022-06-27", "end": "2022-07-03", "owner": "shop"},
        {"start": "2022-06-01", "end": "2022-08-31"}])


def append_visit_days(hits: DataFrame, start, end, path: str) -> None:
    """Load the report of the days [start, end] into the table under ``path``, one partition per report date.

    A run replaces the partitions of its days only.  A day that has no sessions any more gets an empty one.
    """
    report = stored(report_for_days(hits, start, end), "visits-report")
    report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path)
    filled = {row["date"] for row in report.select("date").distinct().collect()}
    first, last = (datetime.date.fromisoformat(str(day)) for day in (start, end))
    for k in range((last - first).days + 1):
        day = first + datetime.timedelta(days=k + DATE_SHIFT_DAYS)
        if day not in filled:
            report.drop("date").limit(0).write.mode("overwrite").parquet(f"{path}/date={day}")


def read_visit_table(spark: SparkSession, path: str) -> DataFrame:
    """The daily visits table in report column order."""
    schema = ("landingPagePath string, medium string, sourceMedium string, region string, city string, "
              "country string, users bigint, sessions bigint, pageviews bigint, bounceRate double, owner string, date date")
    return spark.read.schema(schema).parquet(path).select(*EXPORTED_COLUMNS)


def visits_daily_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every day with hits into a fresh report table, then rerun one day to show it replaces."""
    hits = read_table(spark, base_dir, "web_hits")
    bounds = hits.agg(F.min(F.to_date("ts")), F.max(F.to_date("ts"))).first()
    path = run_dir(spark, "visits-daily")
    if bounds[0] is None:
        return report_for_days(hits, "2000-01-01", "2000-01-01").limit(0)
    append_visit_days(hits, bounds[0], bounds[1], path)
    append_visit_days(hits, bounds[0], bounds[0], path)
    return read_visit_table(spark, path)


def top_per_group(df: DataFrame, group: str, item: str, order, k: int, buckets: int = 64) -> DataFrame:
    """The first ``k`` rows per ``group`` under a total ``order``, ranked 1..k in column ``rank``.

    Two phases keep a group with very many items from landing in one task: the
    top ``k`` within (group, hash bucket of the item), then the top ``k`` of
    those few candidates per group.
    """
    bucket = F.pmod(F.hash(F.col(item)), F.lit(buckets))
    first = Window.partitionBy(group, "_bucket").orderBy(*order)
    candidates = (df.withColumn("_bucket", bucket)
                    .withColumn("_rank", F.row_number().over(first)).where(F.col("_rank") <= k)
                    .drop("_bucket", "_rank"))
    final = Window.partitionBy(group).orderBy(*order)
    return candidates.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k)


def top_landing_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day the ten landing pages with the most sessions (ties by path, missing path last)."""
    sessions = report_dimensions(hit_sessions(read_table(spark, base_dir, "web_hits")))
    counts = sessions.groupBy("date", "landingPagePath").agg(F.count(F.lit(1)).alias("sessions"))
    order = [F.col("sessions").desc(), F.col("landingPagePath").asc_nulls_last()]
    ranked = top_per_group(counts, "date", "landingPagePath", order, TOP_PAGES)
    return ranked.select("date", "rank", "landingPagePath", "sessions")


def site_section(path):
    """First path segment of a landing page, lower-cased, without query string; '' for the home page."""
    no_query = F.regexp_replace(F.coalesce(path, F.lit("")), r"[?#].*$", "")
    return F.lower(F.coalesce(F.get(F.split(no_query, "/", 3), 1), F.lit("")))


def section_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per session start date and site section: sessions, users and bounce rate."""
    sessions = report_dimensions(hit_sessions(read_table(spark, base_dir, "web_hits")))
    return sessions.groupBy("date", site_section(F.col("landingPagePath")).alias("section")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("user_id").alias("users"),
        (F.sum((F.col("hits") == 1).cast("long")) * 100.0 / F.count(F.lit(1))).alias("bounceRate"),
    )


def plain_page(path: str):
    """A page's path in lower case, without query string and closing slashes."""
    return F.regexp_replace(F.lower(F.regexp_replace(path, r"(?s)\?.*", "")), "/+$", "")


def checkout_steps(hits: DataFrame) -> DataFrame:
    """The hits with a flag for each step of a purchase that they are; only pageviews with a path count."""
    page = plain_page("pagePath")
    steps = {"saw_tickets": F.substring_index(page, "/", -1) == "tickets", "checkout": page == "/checkout", "purchased": page == "/checkout/danke"}
    return hits.withColumns({name: F.coalesce(F.col("is_pageview") & step, F.lit(False)) for name, step in steps.items()})


def checkout_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per session start date and traffic source: sessions, those that reached each step of a purchase, and their conversion."""
    steps = ("saw_tickets", "checkout", "purchased")
    sessions = sessionize(checkout_steps(first_arrivals(read_table(spark, base_dir, "web_hits"))), GAP_SECONDS, steps)
    source = F.concat("source", F.lit(" / "), "medium").alias("sourceMedium")
    counts = sessions.groupBy(F.to_date("start_ts").alias("date"), source).agg(F.count("*").alias("sessions"), *(F.count_if(step).alias(step) for step in steps))
    return counts.withColumn("conversion", F.col("purchased") / F.col("sessions"))


def hit_report_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every hit with its report date (hit date plus one day)."""
    hits = read_table(spark, base_dir, "web_hits")
    return hits.select("hit_id", "ts", shift_date("ts", DATE_SHIFT_DAYS).alias("report_date"))


def monthly_export_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month with hits: first and last day and the export file name."""
    hits = read_table(spark, base_dir, "web_hits")
    months = hits.select(F.trunc(F.to_date("ts"), "month").alias("start")).distinct()
    months = months.withColumn("end", F.last_day("start"))
    return months.withColumn("label", export_label(OWNER, F.col("start"), F.col("end")))


def landing_path_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every hit's page path split on '/' into ten columns, the last holding the rest."""
    hits = read_table(spark, base_dir, "web_hits").select("hit_id", "pagePath")
    return split_columns(hits, "pagePath", "/", PATH_PARTS)


def week_of_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hits of 2022-07-01 to 2022-07-07 with the columns the visits report needs."""
    return report_hits(read_table(spark, base_dir, "web_hits"))


def report_hits(hits: DataFrame) -> DataFrame:
    """The same from any table of hits; one landed by day is read for these days only."""
    return read_range(hits, "ts", ["hit_id", "user_id", "ts", "pagePath", "source", "medium", "region", "city",
                                   "country"], RANGE_START, RANGE_END)


FIRST_HITS_SQL = "WITH h AS (SELECT * FROM web_hits QUALIFY row_number() OVER (PARTITION BY hit_id ORDER BY received) = 1)"
SESSION_STARTS_SQL = FIRST_HITS_SQL + """,
starts AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts > lag(ts) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS st
      FROM h WINDOW w AS (PARTITION BY user_id ORDER BY ts, hit_id)),
g AS (SELECT *, sum(st) OVER (PARTITION BY user_id ORDER BY ts, hit_id ROWS UNBOUNDED PRECEDING) AS sid FROM starts)
"""
_SESSIONS_SQL = SESSION_STARTS_SQL + """,
counts AS (SELECT user_id, sid, count(*) AS hits, sum(CASE WHEN is_pageview THEN 1 ELSE 0 END) AS pageviews
           FROM g GROUP BY user_id, sid),
sessions AS (SELECT g.user_id, CAST(g.ts AS DATE) AS date, g.pagePath AS landingPagePath, g.medium,
                    g.source || ' / ' || g.medium AS sourceMedium, g.region, g.city, g.country, c.hits, c.pageviews
             FROM g JOIN counts AS c USING (user_id, sid) WHERE g.st = 1)
"""
_METRICS_SELECT = """
SELECT {date} AS date, landingPagePath, medium, sourceMedium, region, city, country,
       count(DISTINCT user_id) AS users, count(*) AS sessions, CAST(sum(pageviews) AS BIGINT) AS pageviews,
       CAST(sum(CASE WHEN hits = 1 THEN 1 ELSE 0 END) AS DOUBLE) * 100.0 / count(*) AS bounceRate{owner}
FROM sessions {where}
GROUP BY ALL
"""
VISITS_METRICS_SQL = _SESSIONS_SQL + _METRICS_SELECT.format(date="date", owner="", where="")
VISITS_EXPORT_SQL = _SESSIONS_SQL + _METRICS_SELECT.format(
    date="date + 1", owner=", 'web' AS owner",
    where="WHERE date BETWEEN DATE '2022-07-01' AND DATE '2022-07-31'")
VISITS_DAILY_APPEND_SQL = _SESSIONS_SQL + _METRICS_SELECT.format(date="date + 1", owner=", 'web' AS owner", where="")
TOP_LANDING_PAGES_SQL = _SESSIONS_SQL + """
SELECT date, CAST(rank AS INTEGER) AS rank, landingPagePath, sessions FROM (
  SELECT date, landingPagePath, count(*) AS sessions,
         row_number() OVER (PARTITION BY date ORDER BY count(*) DESC, landingPagePath ASC NULLS LAST) AS rank
  FROM sessions GROUP BY date, landingPagePath)
WHERE rank <= 10
"""
SECTION_VISITS_SQL = _SESSIONS_SQL + """
SELECT date, lower(COALESCE(string_split(regexp_replace(COALESCE(landingPagePath, ''), '[?#].*$', ''), '/')[2], ''))
         AS section,
       count(*) AS sessions, count(DISTINCT user_id) AS users,
       CAST(sum(CASE WHEN hits = 1 THEN 1 ELSE 0 END) AS DOUBLE) * 100.0 / count(*) AS bounceRate
FROM sessions GROUP BY 1, 2
"""
CHECKOUT_FUNNEL_SQL = _SESSIONS_SQL + """, pages AS (
  SELECT user_id, sid, rtrim(lower(string_split(pagePath, '?')[1]), '/') AS page FROM g WHERE is_pageview AND pagePath IS NOT NULL),
reached AS (SELECT user_id, sid, bool_or(string_split(page, '/')[-1] = 'tickets') AS t, bool_or(page = '/checkout') AS c,
                   bool_or(page = '/checkout/danke') AS p FROM pages GROUP BY user_id, sid)
SELECT CAST(g.ts AS DATE) AS date, g.source || ' / ' || g.medium AS sourceMedium, count(*) AS sessions, count(*) FILTER (t) AS saw_tickets,
       count(*) FILTER (c) AS checkout, count(*) FILTER (p) AS purchased, CAST(count(*) FILTER (p) AS DOUBLE) / count(*) AS conversion
FROM g LEFT JOIN reached USING (user_id, sid) WHERE g.st = 1 GROUP BY 1, 2
"""
SHIFT_DATE_SQL = "SELECT hit_id, ts, CAST(ts AS DATE) + 1 AS report_date FROM web_hits"
FORMAT_EXPORT_LABEL_SQL = """
SELECT start, "end", 'visits_web_' || strftime(start, '%Y%m%d') || '_' || strftime("end", '%Y%m%d') || '.csv' AS label
FROM (SELECT DISTINCT CAST(date_trunc('month', ts) AS DATE) AS start,
             CAST(last_day(ts) AS DATE) AS "end" FROM web_hits)
"""
SPLIT_PATH_COLUMNS_SQL = "SELECT hit_id, pagePath, " + ", ".join(
    f"COALESCE(string_split(COALESCE(pagePath, ''), '/')[{i}], '') AS V{i}" for i in range(1, 10)
) + ", COALESCE(array_to_string(string_split(COALESCE(pagePath, ''), '/')[10:], '/'), '') AS V10 FROM web_hits"
SOURCE_DATE_RANGE_SQL = """
SELECT hit_id, user_id, ts, pagePath, source, medium, region, city, country FROM web_hits
WHERE CAST(ts AS DATE) BETWEEN DATE '2022-07-01' AND DATE '2022-07-07'
"""
VISITS_EXPORT_PERIODS_SQL = _SESSIONS_SQL + "\nUNION ALL\n".join(
    "SELECT 'visits_{0}_{1}_{2}' AS file, * FROM (".format(owner, start.replace("-", ""), end.replace("-", ""))
    + _METRICS_SELECT.format(date="date + 1", owner=f", '{owner}' AS owner", where=f"WHERE date BETWEEN DATE '{start}' AND DATE '{end}'") + ")"
    for owner, start, end in [("web", "2022-07-01", "2022-07-01"), ("shop", "2022-06-27", "2022-07-03"), ("web", "2022-06-01", "2022-08-31")])
APPROX_DAILY_USERS_EXACT_SQL = """
SELECT CAST(ts AS DATE) AS date, CAST(count(DISTINCT user_id) AS DOUBLE) AS users_est, count(DISTINCT hit_id) AS hits
FROM web_hits GROUP BY 1
"""
