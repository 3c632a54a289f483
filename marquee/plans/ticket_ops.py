"""Single-operator jobs over the ticketing tables: filters, flags, joins and grouping.

Each job shows one building block of the ticket mart on the real tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.money import cents_to_units, whole_units
from marquee.operators import filters, flags, grouping, reshape
from marquee.operators.joins import attach_role, left_lookup, live_versions
from marquee.operators.schema import normalize_column_names, tag_owner
from marquee.plans.ticket_mart import CUTOFF
from marquee.sources.tables import read_table

# German display names of the ticket columns, as shown to box-office staff.
TICKET_ALIASES = [("id", "Ticket Nr"), ("row", "Reihe"), ("seatInRow", "Platz in Reihe"),
                  ("code", "Gültiger Code"), ("currentPlace", "Status")]

EXCLUDED_CHANNELS = ["web", "app"]
OWNER = "main"
CHUNK_SIZE = 5000
PREVIEW_ROWS = 6


def orders_since(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders placed on or after the cutoff; the predicate is pushed into the scan."""
    return filters.since(read_table(spark, base_dir, "app_orders"), "orderDate", CUTOFF)


FILTER_SINCE_SQL = "SELECT * FROM app_orders WHERE orderDate >= TIMESTAMP '2021-07-01 00:00:00'"


def scanned_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ticket: 1 when it was scanned at entry, else 0."""
    t = read_table(spark, base_dir, "app_tickets")
    return t.select("id", flags.present_flag("firstScanned").alias("scanned"))


FLAG_NOT_NULL_SQL = "SELECT id, CASE WHEN firstScanned IS NULL THEN 0 ELSE 1 END AS scanned FROM app_tickets"


def ticket_status_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ticket: its status and the 0/1 sales flags derived from it."""
    t = read_table(spark, base_dir, "app_tickets")
    return t.select("id", "currentPlace", *[c.alias(n) for n, c in flags.status_flags().items()])


FLAG_STATUS_SQL = """
SELECT id, currentPlace,
       CASE WHEN currentPlace IN ('assigned', 'shipped') THEN 1 ELSE 0 END AS ticketsTotal,
       CASE WHEN currentPlace = 'assigned' THEN 1 ELSE 0 END AS assigned,
       CASE WHEN currentPlace = 'shipped' THEN 1 ELSE 0 END AS shipped,
       CASE WHEN currentPlace = 'canceled' THEN 1 ELSE 0 END AS canceled,
       CASE WHEN currentPlace = 'available' THEN 1 ELSE 0 END AS available
FROM app_tickets
"""


def orders_outside_channels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose channel is not web or app, compared exactly; NULL channels are kept."""
    return filters.filter_not_in(read_table(spark, base_dir, "app_orders"), "channel", EXCLUDED_CHANNELS)


FILTER_NOT_IN_SQL = "SELECT * FROM app_orders WHERE channel IS NULL OR channel NOT IN ('web', 'app')"


def seat_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row and seat numbers as text of at most ten characters."""
    t = read_table(spark, base_dir, "app_tickets")
    return t.select("id", F.substring(F.col("row").cast("string"), 1, 10).alias("ticketRow"),
                    F.substring(F.col("seatInRow").cast("string"), 1, 10).alias("ticketSeatInRow"))


CAST_CHAR_N_SQL = """
SELECT id, substr(CAST("row" AS VARCHAR), 1, 10) AS ticketRow, substr(CAST(seatInRow AS VARCHAR), 1, 10) AS ticketSeatInRow
FROM app_tickets
"""


def item_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item prices and summed adjustments in currency units (adjustments pre-aggregated per item)."""
    items = read_table(spark, base_dir, "app_order_items")
    adjustments = read_table(spark, base_dir, "app_order_item_adjustments")
    per_item = adjustments.groupBy("orderItemId").agg(F.sum(cents_to_units("amount")).alias("adjustmentTotal"))
    joined = items.join(per_item, items["no"] == per_item["orderItemId"], "left")
    return joined.select("no", cents_to_units("singleAmount").alias("totalAmount"),
                         F.col("adjustmentTotal").cast("decimal(31,2)").alias("adjustmentTotal"))


MINOR_TO_MAJOR_UNITS_SQL = """
SELECT i.no, CAST(CAST(i.singleAmount AS DECIMAL(20, 0)) / 100 AS DECIMAL(21, 2)) AS totalAmount, a.adjustmentTotal
FROM app_order_items AS i
LEFT JOIN (SELECT orderItemId, CAST(SUM(CAST(CAST(amount AS DECIMAL(20, 0)) / 100 AS DECIMAL(21, 2))) AS DECIMAL(31, 2))
           AS adjustmentTotal FROM app_order_item_adjustments GROUP BY orderItemId) AS a ON a.orderItemId = i.no
"""


def whole_item_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item prices as whole currency units: missing becomes 0, cents are cut off."""
    items = read_table(spark, base_dir, "app_order_items")
    return items.select("no", whole_units(cents_to_units("singleAmount")).alias("totalAmount"))


FILL_AND_TRUNCATE_SQL = """
SELECT no, CAST(trunc(COALESCE(CAST(CAST(singleAmount AS DECIMAL(20, 0)) / 100 AS DECIMAL(21, 2)), 0)) AS INTEGER)
       AS totalAmount
FROM app_order_items
"""


def ticket_display_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticket columns under their German display names."""
    t = read_table(spark, base_dir, "app_tickets")
    return t.select(*[F.col(src).alias(alias) for src, alias in TICKET_ALIASES])


PROJECT_ALIAS_SQL = """
SELECT id AS "Ticket Nr", "row" AS "Reihe", seatInRow AS "Platz in Reihe", code AS "Gültiger Code",
       currentPlace AS "Status"
FROM app_tickets
"""


def warehouse_ticket_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The display columns renamed to warehouse-safe names."""
    return normalize_column_names(ticket_display_columns(spark, base_dir))


NORMALIZE_COLUMN_NAMES_SQL = """
SELECT id AS Ticket_Nr, "row" AS Reihe, seatInRow AS Platz_in_Reihe, code AS Gueltiger_Code, currentPlace AS Status
FROM app_tickets
"""


def orders_with_owner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders tagged with the owner 'main'."""
    return tag_owner(read_table(spark, base_dir, "app_orders"), OWNER)


TAG_OWNER_SQL = "SELECT *, 'main' AS owner FROM app_orders"


def order_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six orders with the smallest order number."""
    return reshape.head(read_table(spark, base_dir, "app_orders"), "no", PREVIEW_ROWS)


LIMIT_HEAD_SQL = "SELECT * FROM app_orders ORDER BY no LIMIT 6"


def order_chunks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders numbered into chunks of 5000 by order number."""
    return reshape.chunk_rows(read_table(spark, base_dir, "app_orders"), "no", CHUNK_SIZE)


CHUNK_ROWS_SQL = """
SELECT *, CAST((row_number() OVER (ORDER BY no) - 1) // 5000 + 1 AS INTEGER) AS chunk FROM app_orders
"""


def _chain(spark: SparkSession, base_dir: str) -> DataFrame:
    tickets = read_table(spark, base_dir, "app_tickets").select(F.col("id").alias("ticketId"))
    refs = read_table(spark, base_dir, "app_order_ticket_references")
    items = read_table(spark, base_dir, "app_order_items").select(F.col("no").alias("orderItemId"), "orderId")
    orders = read_table(spark, base_dir, "app_orders").select(
        F.col("no").alias("orderId"), "orderDate", "contactId")
    contacts = read_table(spark, base_dir, "co_contacts").select(
        F.col("id").alias("contactId"), "firstName", "lastName")
    rows = tickets.join(refs, "ticketId", "left")
    for lookup, key in ((items, "orderItemId"), (orders, "orderId"), (contacts, "contactId")):
        rows = left_lookup(rows, lookup, key, "ticketId")  # unsold tickets have no keys
    return rows


def ticket_buyer_chain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticket -> reference -> order item -> order -> buyer, all left lookups."""
    return _chain(spark, base_dir).select("ticketId", "orderItemId", "orderId", "orderDate", "contactId",
                                          "firstName", "lastName")


_CHAIN_SQL = """
SELECT t.id AS ticketId, r.orderItemId, i.orderId, o.orderDate, o.contactId, c.firstName, c.lastName
FROM app_tickets AS t
LEFT JOIN app_order_ticket_references AS r ON r.ticketId = t.id
LEFT JOIN app_order_items AS i ON i.no = r.orderItemId
LEFT JOIN app_orders AS o ON o.no = i.orderId
LEFT JOIN co_contacts AS c ON c.id = o.contactId
"""
JOIN_LEFT_CHAIN_SQL = _CHAIN_SQL


def ticket_first_buyer(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per ticket from its chain rows, every column from the same (smallest) row."""
    order = ["orderItemId", "orderId", "orderDate", "contactId", "firstName", "lastName"]
    return grouping.pick_row(ticket_buyer_chain(spark, base_dir), ["ticketId"], order, order)


GROUP_PICK_ROW_SQL = f"""
SELECT * FROM ({_CHAIN_SQL})
QUALIFY row_number() OVER (PARTITION BY ticketId ORDER BY orderItemId NULLS FIRST, orderId NULLS FIRST,
    orderDate NULLS FIRST, contactId NULLS FIRST, firstName NULLS FIRST, lastName NULLS FIRST) = 1
"""


def ticket_live_show(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ticket with its show's live version; draft rows never match."""
    tickets = read_table(spark, base_dir, "app_tickets")
    shows = read_table(spark, base_dir, "ae_shows")
    live = shows.where(F.col("stage") == "live").select(
        F.col("id").alias("_liveId"), F.col("no").alias("showNo"), "startDate", "eventId")
    joined = tickets.join(live, tickets["showId"] == live["_liveId"], "left")
    return joined.select(F.col("id").alias("ticketId"), "showId", "showNo", "startDate", "eventId")


JOIN_LIVE_STAGE_SQL = """
SELECT t.id AS ticketId, t.showId, s.no AS showNo, s.startDate, s.eventId
FROM app_tickets AS t LEFT JOIN ae_shows AS s ON s.id = t.showId AND s.stage = 'live'
"""


def ticket_promotions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickets resolved to order items and promotions through both bridge tables, multiplicity kept."""
    tickets = read_table(spark, base_dir, "app_tickets").select(F.col("id").alias("ticketId"))
    refs = read_table(spark, base_dir, "app_order_ticket_references")
    promo_refs = read_table(spark, base_dir, "app_order_promotion_references")
    promotions = read_table(spark, base_dir, "app_promotions").select(
        F.col("id").alias("promotionId"), F.col("name").alias("promotionName"), F.col("type").alias("promotionType"))
    return (tickets.join(refs, "ticketId", "left")
                   .join(promo_refs, "orderItemId", "left")
                   .join(promotions, "promotionId", "left")
                   .select("ticketId", "orderItemId", "promotionId", "promotionName", "promotionType"))


JOIN_BRIDGE_SQL = """
SELECT t.id AS ticketId, r.orderItemId, pr.promotionId, p.name AS promotionName, p.type AS promotionType
FROM app_tickets AS t
LEFT JOIN app_order_ticket_references AS r ON r.ticketId = t.id
LEFT JOIN app_order_promotion_references AS pr ON pr.orderItemId = r.orderItemId
LEFT JOIN app_promotions AS p ON p.id = pr.promotionId
"""


def partners_and_organizers(t: dict[str, DataFrame]) -> DataFrame:
    """Each ticket's promotion partners and its event's organizer, both named by the accounts table ``co_accounts``.

    One row per ticket, order item and promotion.  A ticket without a live show has no organizer.
    """
    promotions = t["app_promotions"].select(F.col("id").alias("promotionId"), "partnerId")
    events = t["ae_events"].select(F.col("id").alias("eventId"), "organizerId")
    shows = live_versions(t["ae_shows"]).select(F.col("id").alias("showId"), "eventId").join(events, "eventId", "left")
    rows = (t["app_tickets"].select(F.col("id").alias("ticketId"), "showId")
            .join(t["app_order_ticket_references"], "ticketId", "left")
            .join(t["app_order_promotion_references"], "orderItemId", "left")
            .join(promotions, "promotionId", "left")
            .join(shows, "showId", "left"))
    for key, role in (("partnerId", "account"), ("organizerId", "organizer")):
        rows = attach_role(rows, t["co_accounts"], key, role)
    return rows.select("ticketId", "orderItemId", "promotionId", "accountName", "organizerName")


def item_adjustment_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order items joined to their adjustments; an item can appear several times."""
    items = read_table(spark, base_dir, "app_order_items")
    adjustments = read_table(spark, base_dir, "app_order_item_adjustments")
    joined = items.join(adjustments, items["no"] == adjustments["orderItemId"], "left")
    return joined.select("no", "singleAmount", F.col("amount").alias("adjustment"))


JOIN_FANOUT_SQL = """
SELECT i.no, i.singleAmount, a.amount AS adjustment
FROM app_order_items AS i LEFT JOIN app_order_item_adjustments AS a ON a.orderItemId = i.no
"""


def unsold_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickets that no order item references (NULL-safe anti join)."""
    tickets = read_table(spark, base_dir, "app_tickets")
    refs = read_table(spark, base_dir, "app_order_ticket_references")
    return filters.anti_join(tickets, refs, "id", "ticketId")


JOIN_ANTI_SQL = """
SELECT * FROM app_tickets AS t
WHERE NOT EXISTS (SELECT 1 FROM app_order_ticket_references AS r WHERE r.ticketId IS NOT DISTINCT FROM t.id)
"""


def item_promotion_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order item: its promotion names sorted and comma-joined (repeats kept), and the row count."""
    refs = read_table(spark, base_dir, "app_order_promotion_references")
    promotions = read_table(spark, base_dir, "app_promotions").select(F.col("id").alias("promotionId"), "name")
    joined = refs.join(promotions, "promotionId", "left")
    return grouping.concat_names(joined, "orderItemId", "name", ",", out="promotionNames", count="n")


GROUP_CONCAT_SQL = """
SELECT r.orderItemId, string_agg(p.name, ',' ORDER BY p.name) AS promotionNames, count(*) AS n
FROM app_order_promotion_references AS r LEFT JOIN app_promotions AS p ON p.id = r.promotionId
GROUP BY r.orderItemId
"""


def distinct_ticket_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ticket-to-order-item bridge without repeated rows."""
    return read_table(spark, base_dir, "app_order_ticket_references").distinct()


DISTINCT_ROWS_SQL = "SELECT DISTINCT ticketId, orderItemId FROM app_order_ticket_references"
