"""Reports over the ticketing tables: sales per show, day and buyer, promotions,
rebookings, referential integrity, and approximate statistics for dashboards.

Child tables are aggregated to their join key before they meet their parent
(items per order, references per item), so each join sees one row per key and
every aggregate combines map-side; a show or a buyer holding a large share of
all rows is reduced inside each map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.money import cents_to_units
from marquee.operators.flags import in_flag, SOLD_STATUSES
from marquee.operators.quality import foreign_key_report
from marquee.sources.tables import read_table

# Distinct counts use mergeable HLL sketches (Apache DataSketches): small sets are counted in the
# sketch's exact list and set modes, large ones with a relative standard error of about
# 1.04 / sqrt(2 ** SKETCH_LG_K), 0.4% here.  Quantile sketches use a relative rank error of 1 / accuracy.
SKETCH_LG_K = 16
QUANTILE_ACCURACY = 10000
AMOUNT_QUANTILES = [0.25, 0.5, 0.75, 0.99]
LEAD_QUANTILES = [0.5, 0.9]


def show_sales_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per show: stock, sold, per-status counts, scanned sold tickets and the scan rate."""
    t = read_table(spark, base_dir, "app_tickets")
    sold = in_flag("currentPlace", SOLD_STATUSES)
    out = t.groupBy("showId").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.sum(sold).cast("long").alias("sold"),
        *[F.sum(in_flag("currentPlace", [s])).cast("long").alias(s) for s in ("assigned", "shipped", "canceled", "available")],
        F.sum(F.when((sold == 1) & F.col("firstScanned").isNotNull(), 1).otherwise(0)).cast("long").alias("scanned"),
    )
    return out.withColumn("scan_rate", F.when(F.col("sold") > 0, F.col("scanned") / F.col("sold")))


SHOW_SALES_SUMMARY_SQL = """
SELECT showId, count(*) AS tickets,
       CAST(sum(CASE WHEN currentPlace IN ('assigned', 'shipped') THEN 1 ELSE 0 END) AS BIGINT) AS sold,
       CAST(sum(CASE WHEN currentPlace = 'assigned' THEN 1 ELSE 0 END) AS BIGINT) AS assigned,
       CAST(sum(CASE WHEN currentPlace = 'shipped' THEN 1 ELSE 0 END) AS BIGINT) AS shipped,
       CAST(sum(CASE WHEN currentPlace = 'canceled' THEN 1 ELSE 0 END) AS BIGINT) AS canceled,
       CAST(sum(CASE WHEN currentPlace = 'available' THEN 1 ELSE 0 END) AS BIGINT) AS available,
       CAST(sum(CASE WHEN currentPlace IN ('assigned', 'shipped') AND firstScanned IS NOT NULL THEN 1 ELSE 0 END)
            AS BIGINT) AS scanned,
       CAST(sum(CASE WHEN currentPlace IN ('assigned', 'shipped') AND firstScanned IS NOT NULL THEN 1 ELSE 0 END) AS DOUBLE)
         / nullif(sum(CASE WHEN currentPlace IN ('assigned', 'shipped') THEN 1 ELSE 0 END), 0) AS scan_rate
FROM app_tickets GROUP BY showId
"""


def _items_per_order(items: DataFrame) -> DataFrame:
    return items.groupBy("orderId").agg(
        F.count(F.lit(1)).alias("_items"),
        F.sum(cents_to_units("singleAmount")).alias("_amount"),
    )


def daily_order_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order day and channel as stored: orders, order items and gross amount."""
    orders = read_table(spark, base_dir, "app_orders")
    per_order = _items_per_order(read_table(spark, base_dir, "app_order_items"))
    joined = orders.join(per_order, orders["no"] == per_order["orderId"], "left")
    out = joined.groupBy(F.to_date("orderDate").alias("order_day"), "channel").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("_items"), F.lit(0)).cast("long").alias("items"),
        F.coalesce(F.sum("_amount"), F.lit(0)).cast("decimal(31,2)").alias("amount"),
    )
    return out


DAILY_ORDER_SALES_SQL = """
SELECT CAST(o.orderDate AS DATE) AS order_day, o.channel, count(*) AS orders,
       CAST(COALESCE(sum(i.items), 0) AS BIGINT) AS items,
       CAST(COALESCE(sum(i.amount), 0) AS DECIMAL(31, 2)) AS amount
FROM app_orders AS o
LEFT JOIN (SELECT orderId, count(*) AS items, sum(CAST(singleAmount AS DECIMAL(20, 0)) / 100) AS amount
           FROM app_order_items GROUP BY orderId) AS i ON i.orderId = o.no
GROUP BY 1, 2
"""


def promotion_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per referenced promotion: its name and type, distinct order items and distinct tickets."""
    promo_items = read_table(spark, base_dir, "app_order_promotion_references").distinct()
    item_tickets = read_table(spark, base_dir, "app_order_ticket_references").distinct()
    items = promo_items.groupBy("promotionId").agg(F.count(F.lit(1)).alias("items"))
    tickets = (promo_items.join(item_tickets, "orderItemId")
                          .select("promotionId", "ticketId").distinct()
                          .groupBy("promotionId").agg(F.count(F.lit(1)).alias("tickets")))
    promotions = read_table(spark, base_dir, "app_promotions").select(F.col("id").alias("promotionId"), "name", "type")
    return (items.join(tickets, "promotionId", "left")
                 .join(promotions, "promotionId", "left")
                 .select("promotionId", "name", "type", "items",
                         F.coalesce("tickets", F.lit(0)).alias("tickets")))


PROMOTION_USAGE_SQL = """
SELECT pr.promotionId, p.name, p.type, count(DISTINCT pr.orderItemId) AS items, count(DISTINCT r.ticketId) AS tickets
FROM app_order_promotion_references AS pr
LEFT JOIN app_promotions AS p ON p.id = pr.promotionId
LEFT JOIN app_order_ticket_references AS r ON r.orderItemId = pr.orderItemId
GROUP BY pr.promotionId, p.name, p.type
"""


def contact_order_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per buyer: names, orders, first and last order date, items and total spend."""
    orders = read_table(spark, base_dir, "app_orders").where(F.col("contactId").isNotNull())
    per_order = _items_per_order(read_table(spark, base_dir, "app_order_items"))
    joined = orders.join(per_order, orders["no"] == per_order["orderId"], "left")
    history = joined.groupBy("contactId").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("orderDate").alias("first_order"),
        F.max("orderDate").alias("last_order"),
        F.coalesce(F.sum("_items"), F.lit(0)).cast("long").alias("items"),
        F.coalesce(F.sum("_amount"), F.lit(0)).cast("decimal(31,2)").alias("amount"),
    )
    contacts = read_table(spark, base_dir, "co_contacts").select(F.col("id").alias("contactId"), "firstName", "lastName")
    return history.join(contacts, "contactId", "left").select(
        "contactId", "firstName", "lastName", "orders", "first_order", "last_order", "items", "amount")


CONTACT_ORDER_HISTORY_SQL = """
SELECT o.contactId, c.firstName, c.lastName, count(*) AS orders, min(o.orderDate) AS first_order,
       max(o.orderDate) AS last_order, CAST(COALESCE(sum(i.items), 0) AS BIGINT) AS items,
       CAST(COALESCE(sum(i.amount), 0) AS DECIMAL(31, 2)) AS amount
FROM app_orders AS o
LEFT JOIN (SELECT orderId, count(*) AS items, sum(CAST(singleAmount AS DECIMAL(20, 0)) / 100) AS amount
           FROM app_order_items GROUP BY orderId) AS i ON i.orderId = o.no
LEFT JOIN co_contacts AS c ON c.id = o.contactId
WHERE o.contactId IS NOT NULL
GROUP BY o.contactId, c.firstName, c.lastName
"""


def ticket_rebookings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickets in two or more order items, with their distinct orders and order-date span."""
    refs = read_table(spark, base_dir, "app_order_ticket_references").distinct()
    multi = (refs.groupBy("ticketId").agg(F.count(F.lit(1)).alias("items"))
                 .where(F.col("items") >= 2))
    items = read_table(spark, base_dir, "app_order_items").select(F.col("no").alias("orderItemId"), "orderId")
    orders = read_table(spark, base_dir, "app_orders").select(F.col("no").alias("orderId"), "orderDate")
    linked = (refs.join(multi.select("ticketId"), "ticketId")
                  .join(items, "orderItemId")
                  .join(orders, "orderId", "left"))
    spans = linked.groupBy("ticketId").agg(
        F.count_distinct("orderId").alias("orders"),
        F.min("orderDate").alias("first_order"),
        F.max("orderDate").alias("last_order"),
    )
    return (multi.join(spans, "ticketId", "left")
                 .select("ticketId", "items", F.coalesce("orders", F.lit(0)).alias("orders"),
                         "first_order", "last_order"))


TICKET_REBOOKINGS_SQL = """
WITH r AS (SELECT DISTINCT ticketId, orderItemId FROM app_order_ticket_references),
multi AS (SELECT ticketId, count(*) AS items FROM r GROUP BY ticketId HAVING count(*) >= 2)
SELECT m.ticketId, m.items, count(DISTINCT i.orderId) AS orders, min(o.orderDate) AS first_order,
       max(o.orderDate) AS last_order
FROM multi AS m JOIN r USING (ticketId)
LEFT JOIN app_order_items AS i ON i.no = r.orderItemId
LEFT JOIN app_orders AS o ON o.no = i.orderId
GROUP BY m.ticketId, m.items
"""

# Foreign keys of the ticketing snapshot: child table, column, parent table, column.
FOREIGN_KEYS = [
    ("app_tickets", "showId", "ae_shows", "id"),
    ("app_order_ticket_references", "ticketId", "app_tickets", "id"),
    ("app_order_ticket_references", "orderItemId", "app_order_items", "no"),
    ("app_order_items", "orderId", "app_orders", "no"),
    ("app_orders", "contactId", "co_contacts", "id"),
    ("app_order_item_adjustments", "orderItemId", "app_order_items", "no"),
    ("app_order_promotion_references", "orderItemId", "app_order_items", "no"),
    ("app_order_promotion_references", "promotionId", "app_promotions", "id"),
]


def referential_integrity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per foreign key of the ticketing snapshot: rows, NULL references and dangling references."""
    relations = [(child, read_table(spark, base_dir, child), column, parent, read_table(spark, base_dir, parent), pcol)
                 for child, column, parent, pcol in FOREIGN_KEYS]
    return foreign_key_report(relations)


REFERENTIAL_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}.{col}->{p}.{pc}' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE x.{col} IS NULL) AS null_refs,
       count(*) FILTER (WHERE x.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} AS y WHERE y.{pc} = x.{col}))
         AS orphan_refs
FROM {c} AS x""" for c, col, p, pc in FOREIGN_KEYS)


def _ticket_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    tickets = read_table(spark, base_dir, "app_tickets").select(F.col("id").alias("ticketId"), "showId")
    refs = read_table(spark, base_dir, "app_order_ticket_references")
    items = read_table(spark, base_dir, "app_order_items").select(F.col("no").alias("orderItemId"), "orderId")
    orders = read_table(spark, base_dir, "app_orders").select(F.col("no").alias("orderId"), "contactId")
    return tickets.join(refs, "ticketId").join(items, "orderItemId").join(orders, "orderId")


def approx_contacts_per_show(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct buyers per show from an HLL sketch."""
    rows = _ticket_orders(spark, base_dir).where(F.col("contactId").isNotNull())
    return rows.groupBy("showId").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("contactId", SKETCH_LG_K)).cast("double").alias("buyers_est"))


def approx_daily_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct visitors per day from a sketch; hits are counted exactly."""
    hits = read_table(spark, base_dir, "web_hits").withColumn("date", F.to_date("ts"))
    # two aggregates: an exact distinct count in the same one would build a sketch per hit
    users = hits.groupBy("date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", SKETCH_LG_K)).cast("double").alias("users_est"))
    counts = hits.groupBy(F.col("date").alias("day")).agg(F.count_distinct("hit_id").alias("hits"))
    return users.join(counts, F.col("date").eqNullSafe(F.col("day"))).select("date", "users_est", "hits")


def approx_order_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartiles and 99th percentile of item prices from a quantile sketch."""
    items = read_table(spark, base_dir, "app_order_items")
    sketch = items.agg(F.percentile_approx("singleAmount", AMOUNT_QUANTILES, QUANTILE_ACCURACY).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in AMOUNT_QUANTILES]).alias("q"), F.col("_v").alias("value"))
    return sketch.select(F.inline(pairs)).select(F.col("q").cast("double"), F.col("value").cast("long"))


def scan_lead_time_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minutes between entry scan and show start per show: exact count, sketched median and 90th percentile."""
    tickets = read_table(spark, base_dir, "app_tickets").where(F.col("firstScanned").isNotNull())
    shows = read_table(spark, base_dir, "ae_shows")
    live = (shows.where((F.col("stage") == "live") & F.col("startDate").isNotNull())
                 .groupBy("id").agg(F.min(F.struct("no", "startDate")).alias("_v"))
                 .select(F.col("id").alias("showId"), F.col("_v.startDate").alias("startDate")))
    lead = (tickets.join(live, "showId")
                   .select("showId", (F.timestamp_diff("MICROSECOND", F.col("firstScanned"), F.col("startDate"))
                                      / 60_000_000.0).alias("lead")))
    out = lead.groupBy("showId").agg(
        F.count(F.lit(1)).alias("scans"),
        F.percentile_approx("lead", LEAD_QUANTILES, QUANTILE_ACCURACY).alias("_q"))
    return out.select("showId", "scans", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def normalized_channel(c="channel"):
    """Sales channel as reported: trimmed and lower-cased, blank as NULL."""
    cleaned = F.lower(F.trim(F.col(c)))
    return F.when(cleaned != "", cleaned)


def channel_sales_by_show(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per show and sales channel: tickets, sold tickets and their revenue, from the stock mart.

    A ticket counts under the channel of the order the mart attributes it to;
    tickets never ordered count under a NULL channel.
    """
    from marquee.plans.ticket_mart import ticket_inventory
    tickets = read_table(spark, base_dir, "app_tickets").select(F.col("id").alias("ticketId"),
                                                                 F.col("showId").alias("ticketShowId"))
    mart = ticket_inventory(spark, base_dir).join(tickets, "ticketId")
    return mart.groupBy(F.col("ticketShowId").alias("showId"), normalized_channel().alias("channel")).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.sum("ticketsTotal").cast("long").alias("sold"),
        F.coalesce(F.sum(F.when(F.col("ticketsTotal") == 1, F.col("totalAmount"))), F.lit(0))
         .cast("decimal(31,2)").alias("soldAmount"),
    )
