"""Reports on buyers: how many come back, which events they share, and what promotion partners bring in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.money import cents_to_units
from marquee.operators.flags import SOLD_STATUSES
from marquee.operators.joins import live_versions
from marquee.session import stored
from marquee.sources.tables import read_tables


def units(cents) -> F.Column:
    """A sum of cents as an amount, 0.00 when there is none."""
    return cents_to_units(F.coalesce(cents, F.lit(0))).cast("decimal(31,2)")


def sold_links(t: dict[str, DataFrame]) -> DataFrame:
    """showId, ticketId, orderItemId of sold tickets and the order items that hold them, each once."""
    sold = t["app_tickets"].where(F.col("currentPlace").isin(*SOLD_STATUSES)).select(F.col("id").alias("ticketId"), "showId")
    return t["app_order_ticket_references"].select("ticketId", "orderItemId").distinct().join(sold, "ticketId")


def buyer_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month of the first order and months since: buyers who ordered, their orders and spend, and the share that came back.

    Orders are summed per buyer and month before a buyer's first month is looked up, so a buyer with very
    many orders has as many rows there as months.
    """
    t = read_tables(spark, base_dir, ("app_orders", "app_order_items"))
    spent = t["app_order_items"].groupBy(F.col("orderId").alias("no")).agg(F.sum("singleAmount").alias("cents"))
    orders = t["app_orders"].where("contactId IS NOT NULL AND orderDate IS NOT NULL").select("no", "contactId", "orderDate")
    months = (orders.join(spent, "no", "left").withColumn("month", F.trunc(F.to_date("orderDate"), "month"))
              .groupBy("contactId", "month").agg(F.count("*").alias("orders"), F.sum("cents").alias("cents")))
    first = months.withColumn("cohort", F.min("month").over(Window.partitionBy("contactId")))
    after = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    rows = first.groupBy("cohort", after.cast("int").alias("months_after")).agg(
        F.count("*").alias("buyers"), F.sum("orders").alias("orders"), units(F.sum("cents")).alias("amount"))
    everyone = F.first("buyers").over(Window.partitionBy("cohort").orderBy("months_after"))  # all of them ordered in the first month
    return rows.withColumn("retention", F.col("buyers") / everyone)


BUYER_COHORTS_SQL = """
WITH o AS (SELECT no, contactId, CAST(date_trunc('month', orderDate) AS DATE) AS month FROM app_orders
           WHERE contactId IS NOT NULL AND orderDate IS NOT NULL),
c AS (SELECT contactId, min(month) AS cohort FROM o GROUP BY contactId),
amounts AS (SELECT orderId, sum(singleAmount) AS cents FROM app_order_items GROUP BY orderId)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_after, count(DISTINCT contactId) AS buyers, count(*) AS orders,
       CAST(CAST(COALESCE(sum(cents), 0) AS DECIMAL(31, 2)) / 100 AS DECIMAL(31, 2)) AS amount,
       CAST(count(DISTINCT contactId) AS DOUBLE) / any_value((SELECT count(*) FROM c AS every WHERE every.cohort = c.cohort)) AS retention
FROM o JOIN c USING (contactId) LEFT JOIN amounts ON orderId = no GROUP BY cohort, month
"""


def event_affinity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of events with common buyers, and how much more of them there are than chance would have it.

    Buyers with the same events are counted together before pairs are formed.  A buyer's list of events, and so
    the number of pairs from it, is bounded by the catalogue, however often the buyer orders.
    """
    t = read_tables(spark, base_dir, ("app_tickets", "app_order_ticket_references", "app_order_items", "app_orders", "ae_shows"))
    events = live_versions(t["ae_shows"]).groupBy(F.col("id").alias("showId")).agg(F.min_by("eventId", "no").alias("eventId"))
    items = t["app_order_items"].select(F.col("no").alias("orderItemId"), "orderId")
    orders = t["app_orders"].where("contactId IS NOT NULL").select(F.col("no").alias("orderId"), "contactId")
    bought = sold_links(t).join(events, "showId").select("orderItemId", "eventId").distinct().join(items, "orderItemId").join(orders, "orderId")
    baskets = stored(bought.groupBy("contactId").agg(F.sort_array(F.collect_set("eventId")).alias("events"))
                     .groupBy("events").agg(F.count("*").alias("buyers")), "baskets")
    firsts = baskets.select("buyers", "events", F.posexplode("events").alias("at", "event_a"))
    later = F.slice("events", F.col("at") + 1, F.size("events"))  # from the event itself on, which gives its own buyers
    counts = firsts.select("buyers", "event_a", F.explode(later).alias("event_b")).groupBy("event_a", "event_b").agg(F.sum("buyers").alias("common"))
    alone, everyone = counts.where("event_a = event_b"), baskets.agg(F.sum("buyers")).scalar()
    by_chance = F.col("buyers_a").cast("double") * F.col("buyers_b")
    return (counts.where("event_a < event_b")
            .join(alone.select("event_a", F.col("common").alias("buyers_a")), "event_a")
            .join(alone.select("event_b", F.col("common").alias("buyers_b")), "event_b")
            .select("event_a", "event_b", "buyers_a", "buyers_b", "common", (F.col("common").cast("double") * everyone / by_chance).alias("lift")))


EVENT_AFFINITY_SQL = """
WITH live AS (SELECT id AS showId, min_by(eventId, no) AS eventId FROM ae_shows WHERE stage = 'live' GROUP BY id),
b AS (SELECT DISTINCT o.contactId, l.eventId FROM app_tickets AS t JOIN live AS l USING (showId)
      JOIN app_order_ticket_references AS r ON r.ticketId = t.id JOIN app_order_items AS i ON i.no = r.orderItemId
      JOIN app_orders AS o ON o.no = i.orderId WHERE t.currentPlace IN ('assigned', 'shipped') AND o.contactId IS NOT NULL),
n AS (SELECT eventId, count(*) AS buyers FROM b GROUP BY eventId),
pairs AS (SELECT x.eventId AS event_a, y.eventId AS event_b, count(*) AS common FROM b AS x JOIN b AS y USING (contactId)
          WHERE x.eventId < y.eventId GROUP BY ALL)
SELECT event_a, event_b, p.buyers AS buyers_a, q.buyers AS buyers_b, common,
       CAST(common AS DOUBLE) * (SELECT count(DISTINCT contactId) FROM b) / (CAST(p.buyers AS DOUBLE) * q.buyers) AS lift
FROM pairs JOIN n AS p ON p.eventId = event_a JOIN n AS q ON q.eventId = event_b
"""


def partner_promotion_settlement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per promotion partner and month of the order: orders, items, sold tickets and revenue of the partner's promotions.

    An item counts once for each partner.  Its amounts and its tickets go in as rows of their own, so that
    neither multiplies the other.
    """
    t = read_tables(spark, base_dir, ("app_tickets", "app_order_ticket_references", "app_order_items", "app_orders",
                                      "app_order_item_adjustments", "app_order_promotion_references", "app_promotions"))
    partners = t["app_promotions"].where("partnerId IS NOT NULL").select(F.col("id").alias("promotionId"), "partnerId")
    promoted = t["app_order_promotion_references"].join(partners, "promotionId").select("orderItemId", "partnerId").distinct()
    adjusted = t["app_order_item_adjustments"].select("orderItemId", "amount").distinct().groupBy("orderItemId").agg(F.sum("amount").alias("adjusted"))
    months = t["app_orders"].select(F.col("no").alias("orderId"), F.trunc(F.to_date("orderDate"), "month").alias("month"))
    items = (t["app_order_items"].select(F.col("no").alias("orderItemId"), "orderId", "singleAmount")
             .join(promoted, "orderItemId").join(months, "orderId", "left"))
    links = sold_links(t).select("orderItemId", "ticketId")
    amounts = items.join(links, "orderItemId", "left_semi").join(adjusted, "orderItemId", "left")
    tickets = items.join(links, "orderItemId").select("partnerId", "month", "ticketId")
    rows = amounts.unionByName(tickets, allowMissingColumns=True).groupBy("partnerId", "month").agg(
        F.count_distinct("orderId").alias("orders"), F.count("orderItemId").alias("items"), F.count_distinct("ticketId").alias("tickets"),
        units(F.sum("singleAmount")).alias("gross"), units(F.sum("adjusted")).alias("adjustments"))
    return rows.withColumn("net", (F.col("gross") + F.col("adjustments")).cast("decimal(31,2)"))


PARTNER_PROMOTION_SETTLEMENT_SQL = """
WITH links AS (SELECT DISTINCT r.orderItemId, r.ticketId FROM app_order_ticket_references AS r JOIN app_tickets AS t ON t.id = r.ticketId
               WHERE t.currentPlace IN ('assigned', 'shipped')),
partners AS (SELECT DISTINCT r.orderItemId, p.partnerId FROM app_order_promotion_references AS r JOIN app_promotions AS p ON p.id = r.promotionId
             WHERE p.partnerId IS NOT NULL),
adjusted AS (SELECT orderItemId, sum(amount) AS adjusted FROM (SELECT DISTINCT * FROM app_order_item_adjustments) GROUP BY orderItemId),
items AS (SELECT p.partnerId, i.no, i.orderId, i.singleAmount, a.adjusted, CAST(date_trunc('month', o.orderDate) AS DATE) AS month
          FROM partners AS p JOIN app_order_items AS i ON i.no = p.orderItemId LEFT JOIN adjusted AS a ON a.orderItemId = i.no
          LEFT JOIN app_orders AS o ON o.no = i.orderId WHERE i.no IN (SELECT orderItemId FROM links)),
tickets AS (SELECT partnerId, month, count(DISTINCT ticketId) AS tickets FROM items JOIN links ON orderItemId = no GROUP BY ALL),
sums AS (SELECT partnerId, month, count(DISTINCT orderId) AS orders, count(*) AS items, COALESCE(sum(singleAmount), 0) AS gross,
                COALESCE(sum(adjusted), 0) AS adjusted FROM items GROUP BY ALL)
SELECT s.partnerId, s.month, orders, items, tickets, CAST(CAST(gross AS DECIMAL(31, 2)) / 100 AS DECIMAL(31, 2)) AS gross,
       CAST(CAST(adjusted AS DECIMAL(31, 2)) / 100 AS DECIMAL(31, 2)) AS adjustments,
       CAST(CAST(gross + adjusted AS DECIMAL(31, 2)) / 100 AS DECIMAL(31, 2)) AS net
FROM sums AS s JOIN tickets AS t ON t.partnerId = s.partnerId AND t.month IS NOT DISTINCT FROM s.month
"""
