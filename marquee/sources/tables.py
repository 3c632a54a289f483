"""Declared schemas for the landed tables and a Parquet reader that uses them.

Reading with an explicit schema keeps jobs independent of file footers (a
changed upstream type fails loudly instead of silently widening) and lets
Spark skip schema inference over thousands of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_REVENUE_TEXT_COLUMNS = (
    "date orderId countTickets systemFee advanceBookingFee refundingFee articleFee deliveryFee "
    "netPrice grossPrice total organizerId organizerName organizerCity organizerLongitude "
    "organizerLatitude eventId eventName eventGroupId eventGroupName eventStreet eventCity eventLon "
    "eventLat eventType eventTypeName eventTypeGroup customerStreet customerCity vId fId adviser"
).split()

_ORGANIZER_TEXT_COLUMNS = (
    "vId fId pVid adviser canvasser organizerName organizerZip eventId eventName eventGroupId "
    "eventGroupName eventZip eventCity eventLongitude eventLatitude tickets soldTickets totalRevenue "
    "advanceBookingFee refundingFee fee1 fee2 fee3 fee4 fee5 fee6 systemFee systemFeeReseller article "
    "adding discount creditVoucher deliveryFee cancellationFee cashOnDelivery"
).split()


def _text_table(columns: list[str]) -> str:
    return ", ".join(["workbook string", "rowNo int"] + [f"{c} string" for c in columns])


SCHEMAS: dict[str, str] = {
    # ticketing database snapshot
    "app_tickets": (
        "id bigint, row int, seatInRow int, code string, currentPlace string, "
        "firstScanned timestamp_ntz, showId bigint, showContingentId bigint, "
        "showSeatmapSectionId bigint"
    ),
    "app_order_ticket_references": "ticketId bigint, orderItemId bigint",
    "app_order_items": "no bigint, orderId bigint, tariffId bigint, singleAmount bigint",
    "app_orders": (
        "no bigint, contactId bigint, channel string, orderDate timestamp_ntz, "
        "lastDatatransUppTransactionId string"
    ),
    "co_contacts": "id bigint, firstName string, lastName string",
    "app_order_item_adjustments": "orderItemId bigint, amount bigint",
    "app_order_promotion_references": "orderItemId bigint, promotionId bigint",
    "app_promotions": "id bigint, type string, name string, partnerId bigint",
    "ae_shows": "id bigint, no bigint, stage string, eventId bigint, startDate timestamp_ntz",
    # lookup tables of the full ticket mart
    "app_show_contingents": "id bigint, contingentId bigint",
    "app_contingents": "id bigint, name string",
    "app_access_show_contingents": "internalId bigint",
    "app_show_seatmap_sections": "id bigint, stage string, sectionNo bigint, seatmapSectionId bigint",
    "app_seatmap_sections": "id bigint, no bigint, dtype string",
    "app_seatmap_section_translation": "seatmapSectionId bigint, locale string, title string",
    "ae_show_translations": "showId bigint, locale string, title string",
    "ae_events": "id bigint, no bigint, organizerId bigint, organizerName string",
    "ae_translations": "no bigint, kind string, locale string, title string",
    "ae_event_translations": "eventId bigint, locale string, title string",
    "co_accounts": "id bigint, name string",
    "ae_tariffs": "id bigint, no bigint",
    "ae_tariff_translations": "tariff_id bigint, locale string, title string",
    "app_show_prices": "tariffId bigint, amount bigint",
    # web tracking
    "web_hits": (
        "hit_id bigint, user_id bigint, ts timestamp_ntz, received timestamp_ntz, "
        "is_pageview boolean, pagePath string, source string, medium string, region string, "
        "city string, country string"
    ),
    # revenue workbooks, every cell as text
    "revenue_raw": _text_table(_REVENUE_TEXT_COLUMNS),
    "partner_revenue_raw": _text_table(_REVENUE_TEXT_COLUMNS),
    "organizer_revenue_raw": _text_table(_ORGANIZER_TEXT_COLUMNS),
    # shared text and event tables
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "events": (
        "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, "
        "props string"
    ),
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, "
        "l_quantity double, l_extendedprice double, l_discount double, l_tax double, "
        "l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz"
    ),
}

TICKETING_TABLES = (
    "app_tickets", "app_order_ticket_references", "app_order_items", "app_orders",
    "co_contacts", "app_order_item_adjustments", "app_order_promotion_references",
    "app_promotions", "ae_shows",
)


LOOKUP_TABLES = (
    "app_show_contingents", "app_contingents", "app_show_seatmap_sections", "app_seatmap_sections",
    "app_seatmap_section_translation", "ae_show_translations", "ae_events", "ae_event_translations",
    "co_accounts", "ae_tariffs", "ae_tariff_translations", "app_show_prices", "app_access_show_contingents",
)


def table_path(base_dir: str, name: str) -> str:
    """Location of a landed table: ``{base_dir}/{name}.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``{base_dir}/{name}.parquet`` with the table's declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, names=TICKETING_TABLES) -> dict[str, DataFrame]:
    """Several landed tables by name, each with its declared schema."""
    return {name: read_table(spark, base_dir, name) for name in names}


def revenue_text_columns() -> list[str]:
    """The order revenue feed's cell columns, in sheet order."""
    return list(_REVENUE_TEXT_COLUMNS)


def organizer_text_columns() -> list[str]:
    """The organizer feed's cell columns, in sheet order."""
    return list(_ORGANIZER_TEXT_COLUMNS)
