"""Reports on small tables worked out by hand.  All rows are made up for the test."""

import datetime

from marquee.plans import revenue, visits
from marquee.sources.tables import SCHEMAS, organizer_text_columns, revenue_text_columns

D = datetime.datetime


def _put(spark, folder, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")


def _tickets(spark, folder):
    """Show 10 of event 7 has four tickets, show 11 only a draft."""
    _put(spark, folder,
         app_tickets=[(1, 1, 1, "A", "assigned", D(2022, 5, 1, 19), 10, None, 50), (2, 1, 2, "B", "shipped", None, 10, None, 51),
                      (3, 1, 3, "C", "available", None, 10, None, 50), (4, 1, 4, "D", "assigned", None, 10, None, None),
                      (5, 1, 5, "E", "assigned", None, 11, None, 50)],
         app_order_ticket_references=[(1, 100), (1, 100), (1, 101), (2, 102), (4, 101), (5, 103)],
         app_order_items=[(100, 1, None, 1000), (101, 2, None, 500), (102, 3, None, None), (103, 3, None, 700)],
         app_orders=[(1, 5, "web", D(2022, 4, 1, 23, 59), None), (2, 5, "web", D(2022, 4, 20), None), (3, None, "app", D(2022, 5, 2), None)],
         ae_shows=[(10, 2, "live", 7, D(2022, 5, 1, 20)), (10, 1, "draft", 8, None), (11, 3, "draft", 7, D(2022, 5, 1))],
         ae_events=[(7, 70, 9, "Veranstalter")],
         app_show_seatmap_sections=[(50, "live", 500, None), (51, "draft", 500, None)],
         ae_translations=[(500, "section", "de", "VIP Parkplatz"), (70, "event", "fr", "Série"), (70, "show", "de", "Film")])


def _feed(spark, name, columns, *rows):
    return spark.createDataFrame([(book, number, *(cells.get(c) for c in columns)) for book, number, cells in rows], SCHEMAS[name])


def test_feeds_against_each_other(spark, scratch_dir):
    order = lambda event, tickets, total, no="1": {"eventId": event, "countTickets": tickets, "total": total, "orderId": no, "date": "2022-07-01 23:30:00"}
    orders = [("a", 2, order("7", "2", "20.5")), ("a", 2, order("7", "2", "20.5")), ("b", 1, order("7.0", "1", "n/a")), ("b", 3, order(None, "9", "9", "x")),
              ("b", 4, order("8", None, None, "2"))]
    _feed(spark, "revenue_raw", revenue_text_columns(), *orders).write.parquet(f"{scratch_dir}/revenue_raw.parquet")
    _feed(spark, "partner_revenue_raw", revenue_text_columns(), orders[0]).write.parquet(f"{scratch_dir}/partner_revenue_raw.parquet")
    _feed(spark, "organizer_revenue_raw", organizer_text_columns(), ("o", 1, {"eventId": " 7", "soldTickets": "2", "totalRevenue": "10"}),
          ("o", 2, {"eventId": "7", "soldTickets": "3", "totalRevenue": "20.123"}), ("o", 3, {"eventId": "9", "soldTickets": "1"}),
          ).write.parquet(f"{scratch_dir}/organizer_revenue_raw.parquet")
    found = {row["eventId"]: tuple(row)[1:] for row in revenue.settlement_reconciliation(spark, scratch_dir).collect()}
    assert found == {7: (2, 2, 3, 5, 2, 20.5, 30.123, 9.62), 8: (1, 0, None, None, None, None, None, None), 9: (0, 1, None, 1, None, None, None, None)}
    days = {(row["owner"], row["eventId"]): tuple(row)[1:2] + tuple(row)[3:] for row in revenue.revenue_by_owner_day(spark, scratch_dir).collect()}
    day = datetime.date(2022, 7, 1)
    assert days == {("main", 7): (day, 2, 1, 3, 20.5), ("main", 8): (day, 1, 1, None, None), ("main", None): (day, 1, 0, 9, 9.0),
                    ("partner", 7): (day, 1, 1, 2, 20.5)}
    current = revenue.revenue_current_orders(spark, scratch_dir)
    assert sorted((row["workbook"], row["rowNo"], row["total"]) for row in current.collect()) == [("b", 1, None), ("b", 3, 9.0), ("b", 4, None)]


def test_checkout_funnel(spark, scratch_dir):
    hit = lambda k, user, minute, path, view=True, source="s": (k, user, D(2022, 7, 1, 12) + datetime.timedelta(minutes=minute), D(2022, 7, 2), view, path,
                                                                source, "m", "r", "c", "de")
    _put(spark, scratch_dir, web_hits=[
        hit(1, 1, 0, "/Shows/7/Tickets/?x=/checkout"), hit(2, 1, 5, "/checkout//"), hit(3, 1, 40, "/checkout/danke"), hit(3, 1, 40, "/checkout/danke"),
        hit(4, 2, 0, "/checkout/danke", view=False), hit(5, 2, 1, None), hit(6, 3, 0, "/tickets-info"), hit(7, 4, 0, "/checkout/danke?id=1", source="t")])
    found = {row["sourceMedium"]: tuple(row)[2:] for row in visits.checkout_funnel(spark, scratch_dir).collect()}
    assert found == {"s / m": (4, 1, 1, 1, 0.25), "t / m": (1, 0, 0, 1, 1.0)}
