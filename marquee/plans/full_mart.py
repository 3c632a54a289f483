"""The ticket mart in its full shape: 36 columns from the ticketing tables and 13 lookup tables.

Besides the order path of :mod:`marquee.plans.ticket_mart`, every ticket gets
its contingent, seat-map section (type, German title and the parking flags),
German show and event titles, the event organizer, the tariff's German title
and price, and the names of the promotion partners.  All lookups are left
joins; stage and locale filters are applied to the lookup tables before they
are joined.

Every lookup can match several rows, and the source database multiplies the
ticket's joined rows accordingly, which repeats the concatenated promotion and
partner names.  Instead of materialising that product, each lookup chain is
reduced to one row per join key: how many rows it contributes, and its
smallest row (NULL first) for the picked columns.  Picks of independent
lookups combine to the smallest joined row, and the names are repeated by the
product of the counts, which gives exactly what the row-by-row join gives.
The lookup tables are catalogues (shows, events, tariffs, accounts), so
adaptive execution can broadcast their summaries after measuring them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.money import cents_to_units
from marquee.operators.filters import since
from marquee.operators.flags import present_flag, section_status_flags, status_flags
from marquee.plans.ticket_mart import CUTOFF, LIVE
from marquee.sources.tables import LOOKUP_TABLES, TICKETING_TABLES, read_tables

GERMAN = "de"

FULL_COLUMNS = [
    "firstName", "lastName", "ticketprice", "ticketId", "ticketRow", "ticketSeatInRow", "startDate", "showNo",
    "showId", "showTitle", "eventTitle", "organizerName", "contingentName", "dtype", "seatmanSectionTitleName",
    "code", "currentPlace", "promotionType", "channel", "orderDate", "totalAmount", "adjustment", "tariffTitle",
    "scanned", "ticketsTotal", "assigned", "shipped", "canceled", "available",
    "VIP Parkplatz verkauft", "VIP Parkplatz verfügbar", "vor Ort zugewiesener Parkplatz verkauft",
    "vor Ort zugewiesener Parkplatz verfügbar", "promotionName", "accountName", "lastDatatransUppTransactionId",
]


def _summary(rows: DataFrame, key: str, picks: list[str], name: str) -> DataFrame:
    """Per key: the number of joined rows and the smallest row over ``picks`` (NULL first)."""
    return rows.groupBy(F.col(key).alias(f"_{name}Key")).agg(
        F.count(F.lit(1)).alias(f"_{name}Rows"),
        F.min(F.struct(*[F.col(p) for p in picks])).alias(f"_{name}"),
    )


def _titles(translations: DataFrame, key: str, alias: str, locale: str = GERMAN) -> DataFrame:
    return translations.where(F.col("locale") == locale).select(F.col(key).alias(f"_{alias}No"),
                                                                F.col("title").alias(alias))


def contingent_summary(t: dict[str, DataFrame]) -> DataFrame:
    """Per show contingent: rows it adds to a ticket and its smallest contingent name."""
    contingents = t["app_contingents"].select(F.col("id").alias("_cid"), F.col("name").alias("contingentName"))
    rows = t["app_show_contingents"].join(contingents, F.col("contingentId") == F.col("_cid"), "left")
    return _summary(rows, "id", ["contingentName"], "contingent")


def section_summary(t: dict[str, DataFrame]) -> DataFrame:
    """Per show seat-map section (live only): rows it adds and its smallest (type, German title)."""
    live = t["app_show_seatmap_sections"].where(F.col("stage") == LIVE)
    sections = t["app_seatmap_sections"].select(F.col("id").alias("_sid"), F.col("no").alias("_sectionNo"), "dtype")
    titles = _titles(t["app_seatmap_section_translation"], "seatmapSectionId", "sectionTitle")
    rows = (live.join(sections, F.col("seatmapSectionId") == F.col("_sid"), "left")
                .join(titles, F.col("_sectionNo") == F.col("_sectionTitleNo"), "left"))
    return _summary(rows, "id", ["dtype", "sectionTitle"], "section")


def show_summary(t: dict[str, DataFrame]) -> DataFrame:
    """Per live show: rows its titles, event, organizer and access contingents add, and the smallest of them.

    Access contingents only multiply rows; no column comes from them.
    """
    shows = t["ae_shows"].where(F.col("stage") == LIVE).select(
        F.col("id").alias("_showId"), F.col("no").alias("showNo"), "eventId", "startDate")
    show_titles = _titles(t["ae_show_translations"], "showId", "showTitle")
    events = t["ae_events"].select(F.col("id").alias("_eventId"), F.col("no").alias("_eventNo"), "organizerId")
    event_titles = _titles(t["ae_event_translations"], "eventId", "eventTitle")
    organizers = t["co_accounts"].select(F.col("id").alias("_organizerId"), F.col("name").alias("organizerName"))
    access = t["app_access_show_contingents"].select(F.col("internalId").alias("_accessShowId"))
    rows = (shows.join(show_titles, F.col("showNo") == F.col("_showTitleNo"), "left")
                 .join(events, F.col("eventId") == F.col("_eventId"), "left")
                 .join(event_titles, F.col("_eventNo") == F.col("_eventTitleNo"), "left")
                 .join(organizers, F.col("organizerId") == F.col("_organizerId"), "left")
                 .join(access, F.col("_showId") == F.col("_accessShowId"), "left"))
    return _summary(rows, "_showId", ["startDate", "showNo", "showTitle", "eventTitle", "organizerName"], "show")


def tariff_summary(t: dict[str, DataFrame]) -> DataFrame:
    """Per tariff id: rows its German titles and prices add, and the smallest (price, title)."""
    titles = _titles(t["ae_tariff_translations"], "tariff_id", "tariffTitle")
    prices = t["app_show_prices"].select(F.col("tariffId").alias("_priceTariff"), F.col("amount").alias("ticketprice"))
    rows = (t["ae_tariffs"].join(titles, F.col("no") == F.col("_tariffTitleNo"), "left")
                           .join(prices, F.col("id") == F.col("_priceTariff"), "left"))
    return _summary(rows, "id", ["ticketprice", "tariffTitle"], "tariff")


def _nulls_first_min(c):
    return F.when(F.count_if(F.col(c).isNull()) > 0, F.lit(None)).otherwise(F.min(c))


def item_summary(t: dict[str, DataFrame]) -> DataFrame:
    """Per order item: promotion rows (with partner accounts) as name lists, adjustments, tariff."""
    accounts = t["co_accounts"].select(F.col("id").alias("_partnerId"), F.col("name").alias("_accountName"))
    promotions = t["app_promotions"].select(F.col("id").alias("promotionId"), "name", "type", "partnerId")
    promo = (t["app_order_promotion_references"].join(promotions, "promotionId", "left")
             .join(accounts, F.col("partnerId") == F.col("_partnerId"), "left")
             .groupBy("orderItemId").agg(
                 F.collect_list("name").alias("_names"),
                 F.collect_list("_accountName").alias("_accounts"),
                 F.count(F.lit(1)).alias("_promotionRows"),
                 _nulls_first_min("type").alias("_promotionType")))
    adjust = t["app_order_item_adjustments"].groupBy("orderItemId").agg(
        F.count(F.lit(1)).alias("_adjustments"), _nulls_first_min("amount").alias("_adjustment"))
    items = t["app_order_items"].select("no", "orderId", "tariffId", "singleAmount")
    tariffs = tariff_summary(t)
    return (items.join(promo, items["no"] == promo["orderItemId"], "left").drop("orderItemId")
                 .join(adjust, items["no"] == adjust["orderItemId"], "left").drop("orderItemId")
                 .join(tariffs, items["tariffId"] == tariffs["_tariffKey"], "left"))


def _repeat(names, times):
    return F.flatten(F.transform(names, lambda n: F.array_repeat(n, times.cast("int"))))


def full_ticket_mart(t: dict[str, DataFrame], cutoff: str | None = CUTOFF) -> DataFrame:
    """All 36 columns for tickets ordered since ``cutoff`` (every ticket when it is None)."""
    orders = t["app_orders"].select(F.col("no").alias("orderId"), "contactId", "channel", "orderDate",
                                    "lastDatatransUppTransactionId")
    chain = "left"
    if cutoff is not None:
        orders = since(orders, "orderDate", cutoff)
        chain = "inner"
    contacts = t["co_contacts"].select(F.col("id").alias("contactId"), "firstName", "lastName")
    orders = orders.join(contacts, "contactId", "left")
    items = item_summary(t)
    refs = t["app_order_ticket_references"]
    linked = (refs.join(items, refs["orderItemId"] == items["no"], chain)
                  .join(orders, "orderId", chain))

    empty = F.array().cast("array<string>")
    item_rows = (F.greatest(F.coalesce("_adjustments", F.lit(0)), F.lit(1))
                 * F.coalesce("_tariffRows", F.lit(1)))
    pick = F.struct(
        "orderDate", "orderId", "orderItemId",
        F.when(F.col("_names").isNotNull(), F.col("_promotionType")).alias("promotionType"),
        F.when(F.col("_adjustments").isNotNull(), F.col("_adjustment")).alias("adjustmentCents"),
        "singleAmount", "channel", "lastDatatransUppTransactionId", "firstName", "lastName",
        F.col("_tariff.ticketprice").alias("ticketprice"), F.col("_tariff.tariffTitle").alias("tariffTitle"),
    )
    per_ticket = linked.groupBy(F.col("ticketId").alias("_ticket")).agg(
        F.min(pick).alias("_pick"),
        F.flatten(F.collect_list(_repeat(F.coalesce("_names", empty), item_rows))).alias("_promotionNames"),
        F.flatten(F.collect_list(_repeat(F.coalesce("_accounts", empty), item_rows))).alias("_accountNames"),
    )

    tickets = t["app_tickets"]
    contingents, sections, shows = contingent_summary(t), section_summary(t), show_summary(t)
    mart = (tickets.join(per_ticket, tickets["id"] == per_ticket["_ticket"], "inner" if cutoff else "left")
                   .join(contingents, tickets["showContingentId"] == contingents["_contingentKey"], "left")
                   .join(sections, tickets["showSeatmapSectionId"] == sections["_sectionKey"], "left")
                   .join(shows, tickets["showId"] == shows["_showKey"], "left"))
    ticket_rows = (F.coalesce("_contingentRows", F.lit(1)) * F.coalesce("_sectionRows", F.lit(1))
                   * F.coalesce("_showRows", F.lit(1)))

    def joined(names):
        repeated = F.array_sort(_repeat(F.coalesce(names, empty), ticket_rows))
        return F.when(F.size(repeated) > 0, F.array_join(repeated, ","))

    title = F.col("_section.sectionTitle")
    columns = {
        "firstName": F.col("_pick.firstName"), "lastName": F.col("_pick.lastName"),
        "ticketprice": F.col("_pick.ticketprice"), "ticketId": F.col("id"),
        "ticketRow": F.substring(F.col("row").cast("string"), 1, 10),
        "ticketSeatInRow": F.substring(F.col("seatInRow").cast("string"), 1, 10),
        "startDate": F.col("_show.startDate"), "showNo": F.col("_show.showNo"), "showId": F.col("_showKey"),
        "showTitle": F.col("_show.showTitle"), "eventTitle": F.col("_show.eventTitle"),
        "organizerName": F.col("_show.organizerName"), "contingentName": F.col("_contingent.contingentName"),
        "dtype": F.col("_section.dtype"), "seatmanSectionTitleName": title,
        "code": F.col("code"), "currentPlace": F.col("currentPlace"),
        "promotionType": F.col("_pick.promotionType"), "channel": F.col("_pick.channel"),
        "orderDate": F.col("_pick.orderDate"), "totalAmount": cents_to_units(F.col("_pick.singleAmount")),
        "adjustment": cents_to_units(F.col("_pick.adjustmentCents")), "tariffTitle": F.col("_pick.tariffTitle"),
        "scanned": present_flag("firstScanned"),
        **status_flags("currentPlace"),
        **section_status_flags(title, "currentPlace"),
        "promotionName": joined(F.col("_promotionNames")), "accountName": joined(F.col("_accountNames")),
        "lastDatatransUppTransactionId": F.col("_pick.lastDatatransUppTransactionId"),
    }
    return mart.select(*[columns[c].alias(c) for c in FULL_COLUMNS])


def read_full_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The ticketing and lookup tables under ``base_dir``, read with their declared schemas."""
    return read_tables(spark, base_dir, TICKETING_TABLES + LOOKUP_TABLES)


def full_sold_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full mart over ``base_dir`` holding the ticketing and lookup tables."""
    return full_ticket_mart(read_full_tables(spark, base_dir), CUTOFF)
