"""How visits to the web site turn into sales: sources that bring buyers, and interest in shows next to their bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.flags import SOLD_STATUSES
from marquee.operators.sessions import first_arrivals, sessionize
from marquee.plans.show_reports import booking_times
from marquee.plans.visits import FIRST_HITS_SQL, GAP_SECONDS, SESSION_STARTS_SQL, checkout_steps, plain_page
from marquee.sources.tables import read_table, read_tables

#: Sessions up to so long before a purchase have a part in it.
TOUCH_DAYS = 30
PERIOD = ("2022-06-01", "2022-08-31")
SHOW_PAGE = r"^/shows/[^/]*-([0-9]{1,18})(/tickets)?\z"


def purchase_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per traffic source: its sessions, and the purchases credited to it by first, last and shared touch.

    A purchase deals one credit in equal parts to the sessions before it.  Each session sums the parts it gets
    from later purchases over a window, so sessions and purchases are never paired.  The windows hold one user's
    sessions, at most 49 a day.
    """
    hits = checkout_steps(first_arrivals(read_table(spark, base_dir, "web_hits")))
    sessions = sessionize(hits, GAP_SECONDS, ("purchased",)).select(
        "user_id", "start_ts", "purchased", F.concat("source", F.lit(" / "), "medium").alias("own"))
    before = f"OVER (PARTITION BY user_id ORDER BY start_ts RANGE BETWEEN INTERVAL {TOUCH_DAYS} DAYS PRECEDING AND CURRENT ROW)"
    after = f"OVER (PARTITION BY user_id ORDER BY start_ts RANGE BETWEEN CURRENT ROW AND INTERVAL {TOUCH_DAYS} DAYS FOLLOWING)"
    touched = sessions.select("*", F.expr(f"first(own) {before}").alias("earliest"), F.expr(f"count(*) {before}").alias("touches"))
    credited = touched.withColumn("shared", F.expr(f"sum(IF(purchased, 1D / touches, 0D)) {after}"))
    pairs = credited.groupBy("own", F.when(F.col("purchased"), F.col("earliest")).otherwise(F.col("own")).alias("earliest")).agg(
        F.count("*").alias("sessions"), F.count_if("purchased").alias("purchases"), F.sum("shared").alias("shared"))
    none = F.lit(0).cast("bigint")

    def credit(source: str, sessions, first, last, shared):
        return F.struct(F.col(source).alias("sourceMedium"), sessions.alias("sessions"), first.alias("first"), last.alias("last"), shared.alias("shared"))

    rows = pairs.select(F.inline(F.array(
        credit("own", F.col("sessions"), none, F.col("purchases"), F.col("shared")),
        credit("earliest", none, F.col("purchases"), none, F.lit(0.0)))))
    return rows.groupBy("sourceMedium").agg(F.sum("sessions").alias("sessions"), F.sum("first").alias("first_touch"),
                                            F.sum("last").alias("last_touch"), F.sum("shared").alias("shared"))


PURCHASE_ATTRIBUTION_SQL = SESSION_STARTS_SQL + """,
bought AS (SELECT DISTINCT user_id, sid FROM g WHERE is_pageview AND rtrim(lower(string_split(pagePath, '?')[1]), '/') = '/checkout/danke'),
s AS (SELECT user_id, sid, ts, source || ' / ' || medium AS sourceMedium FROM g WHERE st = 1),
touches AS (SELECT p.user_id, p.sid, t.sourceMedium, row_number() OVER (w ORDER BY t.ts) AS up, row_number() OVER (w ORDER BY t.ts DESC) AS down,
                   count(*) OVER w AS n
            FROM bought JOIN s AS p USING (user_id, sid) JOIN s AS t ON t.user_id = p.user_id AND t.ts BETWEEN p.ts - INTERVAL 720 HOUR AND p.ts
            WINDOW w AS (PARTITION BY p.user_id, p.sid)),
credit AS (SELECT sourceMedium, count(*) FILTER (up = 1) AS first_touch, count(*) FILTER (down = 1) AS last_touch, sum(1.0::DOUBLE / n) AS shared
           FROM touches GROUP BY sourceMedium),
counts AS (SELECT sourceMedium, count(*) AS sessions FROM s GROUP BY sourceMedium)
SELECT c.sourceMedium, sessions, COALESCE(first_touch, 0) AS first_touch, COALESCE(last_touch, 0) AS last_touch,
       COALESCE(shared, 0.0::DOUBLE) AS shared
FROM counts AS c LEFT JOIN credit AS d ON d.sourceMedium IS NOT DISTINCT FROM c.sourceMedium
"""


def show_web_interest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per show: visitors of its pages and of its ticket page in the summer of 2022, and the tickets booked then."""
    t = read_tables(spark, base_dir, ("web_hits", "app_tickets", "app_order_ticket_references", "app_order_items", "app_orders"))

    def in_period(time: str):
        return F.to_date(time).between(*(F.lit(day).cast("date") for day in PERIOD))

    hits = first_arrivals(t["web_hits"].select("hit_id", "received", "user_id", "ts", "is_pageview", "pagePath"))
    pages = hits.where(in_period("ts") & F.col("is_pageview")).select("user_id", plain_page("pagePath").alias("page")).where(F.col("page").rlike(SHOW_PAGE))
    visits = pages.groupBy(F.regexp_extract("page", SHOW_PAGE, 1).cast("bigint").alias("showId"), "user_id").agg(
        F.bool_or(F.col("page").endswith("/tickets")).alias("tickets"))
    visitors = visits.groupBy("showId").agg(F.count("*").alias("visitors"), F.count_if("tickets").alias("ticket_visitors"))
    sold = t["app_tickets"].where(F.col("currentPlace").isin(*SOLD_STATUSES)).select(F.col("id").alias("ticketId"), "showId")
    booked = sold.join(booking_times(t).where(in_period("booked")), "ticketId").groupBy("showId").agg(F.count("*").alias("tickets"))
    rows = visitors.join(booked, "showId", "full").fillna(0, ["visitors", "ticket_visitors", "tickets"])
    return rows.withColumn("tickets_per_visitor", F.when(F.col("visitors") > 0, F.col("tickets") / F.col("visitors")))


SHOW_WEB_INTEREST_SQL = FIRST_HITS_SQL + """,
pages AS (SELECT user_id, string_split(rtrim(lower(string_split(pagePath, '?')[1]), '/'), '/') AS parts FROM h
          WHERE is_pageview AND pagePath IS NOT NULL AND CAST(ts AS DATE) BETWEEN DATE '2022-06-01' AND DATE '2022-08-31'),
seen AS (SELECT user_id, len(parts) = 4 AS ticketPage, string_split(parts[3], '-')[-1] AS showId FROM pages
         WHERE parts[1] = '' AND parts[2] = 'shows' AND contains(parts[3], '-') AND (len(parts) = 3 OR len(parts) = 4 AND parts[4] = 'tickets')),
visitors AS (SELECT CAST(showId AS BIGINT) AS showId, count(DISTINCT user_id) AS visitors, count(DISTINCT user_id) FILTER (ticketPage) AS ticket_visitors
             FROM seen WHERE regexp_full_match(showId, '[0-9]{1,18}') GROUP BY 1),
booked AS (SELECT any_value(t.showId) AS showId, min(o.orderDate) AS booked FROM app_tickets AS t JOIN app_order_ticket_references AS r ON r.ticketId = t.id
           JOIN app_order_items AS i ON i.no = r.orderItemId JOIN app_orders AS o ON o.no = i.orderId
           WHERE t.currentPlace IN ('assigned', 'shipped') GROUP BY t.id),
tickets AS (SELECT showId, count(*) AS tickets FROM booked WHERE booked >= '2022-06-01' AND booked < '2022-09-01' GROUP BY showId)
SELECT showId, COALESCE(visitors, 0) AS visitors, COALESCE(ticket_visitors, 0) AS ticket_visitors, COALESCE(tickets, 0) AS tickets,
       COALESCE(tickets, 0)::DOUBLE / visitors AS tickets_per_visitor
FROM visitors FULL JOIN tickets USING (showId)
"""
