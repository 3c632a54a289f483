"""The full mart on the small ticket database, with lookups made up for the test."""

from marquee.plans.full_mart import FULL_COLUMNS, full_ticket_mart
from marquee.plans.ticket_ops import partners_and_organizers
from marquee.sources.tables import read_tables
from test_ticket_mart import build


def test_full_mart_cases(spark, scratch_dir):
    build(spark, scratch_dir)
    make = lambda rows, schema: spark.createDataFrame(rows, schema)
    tables = read_tables(spark, scratch_dir)
    tables["app_tickets"] = tables["app_tickets"].selectExpr(
        "id", "row", "seatInRow", "code", "currentPlace", "firstScanned", "showId",
        "IF(id = 1, 7L, NULL) AS showContingentId", "IF(id IN (1, 7), 8L, NULL) AS showSeatmapSectionId")
    tables |= {
        "app_show_contingents": make([(7, 1)], "id bigint, contingentId bigint"),
        "app_contingents": make([(1, "Kontingent")], "id bigint, name string"),
        "app_show_seatmap_sections": make([(8, "live", 3), (8, "draft", 4)], "id bigint, stage string, seatmapSectionId bigint"),
        "app_seatmap_sections": make([(3, 33, "platz"), (4, 44, "alt")], "id bigint, no bigint, dtype string"),
        "app_seatmap_section_translation": make([(33, "de", "VIP Parkplatz"), (33, "fr", "Parking")], "seatmapSectionId bigint, locale string, title string"),
        "ae_show_translations": make([(1, "de", "Film"), (1, "fr", "Cinéma"), (2, "de", "Entwurf")], "showId bigint, locale string, title string"),
        "ae_events": make([(100, 1100, 9)], "id bigint, no bigint, organizerId bigint"),
        "ae_event_translations": make([(1100, "fr", "Série")], "eventId bigint, locale string, title string"),
        "co_accounts": make([(7, "Partner"), (9, "Veranstalter")], "id bigint, name string"),
        "ae_tariffs": make([], "id bigint, no bigint"),
        "ae_tariff_translations": make([], "tariff_id bigint, locale string, title string"),
        "app_show_prices": make([], "tariffId bigint, amount bigint"),
        "app_access_show_contingents": make([(98,)], "internalId bigint"),
    }
    found = full_ticket_mart(tables)
    assert found.columns == FULL_COLUMNS
    rows = {row.ticketId: row for row in found.collect()}
    assert set(rows) == {1, 4, 5, 6, 7}
    assert (rows[1].showTitle, rows[1].eventTitle, rows[1].organizerName, rows[1].contingentName, rows[1].dtype) == (
        "Film", None, "Veranstalter", "Kontingent", "platz")  # no other language steps in, drafts don't count
    assert rows[1]["VIP Parkplatz verkauft"] == 1 and rows[7]["VIP Parkplatz verkauft"] == rows[7]["VIP Parkplatz verfügbar"] == 0
    assert (rows[5].promotionName, rows[5].accountName) == ("a,a,b,b", "Partner,Partner")
    assert (rows[4].showTitle, rows[4].organizerName, rows[4].ticketprice) == (None, None, None)
    # two access contingents of show 10 repeat every joined row of its tickets, and with them the names
    tables["app_access_show_contingents"] = make([(10,), (10,), (20,)], "internalId bigint")
    repeated = {row.ticketId: row for row in full_ticket_mart(tables).collect()}
    assert (repeated[5].promotionName, repeated[5].accountName) == ("a,a,a,a,b,b,b,b", "Partner,Partner,Partner,Partner")
    assert len(repeated) == 5 and repeated[1] == rows[1] and repeated[4] == rows[4]


def test_partners_and_organizers(spark, scratch_dir):
    build(spark, scratch_dir)
    tables = read_tables(spark, scratch_dir) | {
        "ae_events": spark.createDataFrame([(100, 9)], "id bigint, organizerId bigint"),
        "co_accounts": spark.createDataFrame([(7, "Partner"), (9, "Veranstalter")], "id bigint, name string")}
    found = sorted((r.ticketId, r.promotionId or 0, r.accountName, r.organizerName) for r in partners_and_organizers(tables).collect()
                   if r.ticketId in (1, 4, 5, 6))
    assert found == [(1, 0, None, "Veranstalter"), (4, 0, None, None), (5, 1, None, "Veranstalter"),
                     (5, 2, "Partner", "Veranstalter"), (6, 0, None, None)]
