"""Reports on buyers and web sales on small tables worked out by hand.  All rows are made up for the test."""

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from marquee.plans import customer_reports, repeat_buyers, web_sales
from marquee.sources.tables import SCHEMAS, read_tables

D = datetime.datetime


def _put(spark, folder, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")


def _rows(report, spark, folder):
    return sorted((tuple(row) for row in report(spark, folder).collect()), key=str)


def test_buyers(spark, scratch_dir):
    """Buyer 5 orders in January (events 7 and 8) and March, buyer 6 in January (7), a guest in March (8)."""
    ticket = lambda k, place, show: (k, 1, k, "A", place, None, show, None, None)
    order = lambda k, buyer, date: (k, buyer, "web", date, None)
    _put(spark, scratch_dir,
         app_tickets=[ticket(1, "assigned", 10), ticket(2, "shipped", 11), ticket(3, "assigned", 10), ticket(4, "canceled", 11), ticket(5, "assigned", 11)],
         app_order_ticket_references=[(1, 100), (1, 100), (1, 101), (2, 101), (3, 102), (4, 102), (5, 103)],
         app_order_items=[(100, 1, None, 1000), (101, 2, None, 500), (102, 3, None, None), (103, 4, None, 700), (104, 1, None, 250)],
         app_orders=[order(1, 5, D(2022, 1, 31, 23)), order(2, 5, D(2022, 3, 1)), order(3, 6, D(2022, 1, 2)), order(4, None, D(2022, 3, 2)), order(9, 6, None)],
         ae_shows=[(10, 2, "live", 7, None), (11, 3, "live", 8, None), (11, 1, "draft", 9, None)],
         app_order_item_adjustments=[(100, -100), (100, -100), (100, -50), (101, None)],
         app_order_promotion_references=[(100, 1), (100, 2), (101, 1), (101, 3), (104, 1), (102, 4)],
         app_promotions=[(1, "partner", "a", 70), (2, "partner", "b", 70), (3, "partner", "c", 71), (4, "code", "d", None)])
    january, march = datetime.date(2022, 1, 1), datetime.date(2022, 3, 1)
    assert _rows(customer_reports.buyer_cohorts, spark, scratch_dir) == [
        (january, 0, 2, 2, Decimal("12.50"), 1.0), (january, 2, 1, 1, Decimal("5.00"), 0.5)]
    assert _rows(customer_reports.event_affinity, spark, scratch_dir) == [(7, 8, 2, 1, 1, 1.0)]
    # ticket 1 sits in two orders of partner 70; item 104 of the partner's promotion holds no ticket
    assert _rows(customer_reports.partner_promotion_settlement, spark, scratch_dir) == [
        (70, january, 1, 1, 1, Decimal("10.00"), Decimal("-1.50"), Decimal("8.50")),
        (70, march, 1, 1, 2, Decimal("5.00"), Decimal("0.00"), Decimal("5.00")),
        (71, march, 1, 1, 2, Decimal("5.00"), Decimal("0.00"), Decimal("5.00"))]


def test_visits_that_lead_to_sales(spark, scratch_dir):
    hit = lambda k, user, day, path, source, view=True, month=7: (k, user, D(2022, month, day, 12), D(2022, 9, 2), view, path, source, "m", "r", "c", "de")
    bought = "/checkout/danke/?order=1"
    _put(spark, scratch_dir,
         web_hits=[hit(1, 1, 1, "/", "a"), hit(2, 1, 2, "/shows/film-10/", "b"), hit(3, 1, 31, bought, "c"), hit(4, 1, 1, bought, "b", month=8),
                   hit(5, 2, 5, "/Shows/a-b-10/tickets?x", "a"), hit(5, 2, 5, "/Shows/a-b-10/tickets?x", "a"), hit(6, 2, 6, bought, "d", view=False),
                   hit(7, 3, 6, "/shows/film-10/tickets/more", "a"), hit(8, 3, 7, "/shows/10", "a")],
         app_tickets=[(1, 1, 1, "A", "assigned", None, 10, None, None), (2, 1, 2, "A", "assigned", None, 11, None, None), (3, 1, 3, "A", "shipped", None, 11, None, None)],
         app_order_ticket_references=[(1, 100), (2, 100), (3, 100), (3, 101)], app_order_items=[(100, 1, None, 0), (101, 2, None, 0)],
         app_orders=[(1, 5, "web", D(2022, 8, 31, 23, 59), None), (2, 5, "web", D(2022, 5, 31), None)])
    # the purchase of 31 July is 30 days after the first visit, that of 1 August 31 days after it
    found = {row[0]: row[1:] for row in _rows(web_sales.purchase_attribution, spark, scratch_dir)}
    assert {k: v[:3] for k, v in found.items()} == {"a / m": (4, 1, 0), "b / m": (2, 1, 1), "c / m": (1, 0, 1), "d / m": (1, 0, 0)}
    assert [round(found[f"{k} / m"][3], 9) for k in "abcd"] == [round(x, 9) for x in (1 / 3, 1 / 3 + 2 / 3, 2 / 3, 0)]
    assert _rows(web_sales.show_web_interest, spark, scratch_dir) == [(10, 2, 1, 1, 0.5), (11, 0, 0, 1, None)]


def test_repeat_buyers_are_told_from_others(spark, data_root):
    base = f"{data_root}/sf0.01"
    scores = repeat_buyers.repeat_buyer_scores(spark, base).toPandas()
    orders = read_tables(spark, base, ("app_orders",))["app_orders"].where("contactId IS NOT NULL")
    later = orders.where(F.year("orderDate") == 2022).where(F.month("orderDate") >= 7).select("contactId").distinct().toPandas()
    known = orders.where("orderDate < TIMESTAMP_NTZ '2022-07-01 00:00:00'").select("contactId").distinct().count()
    assert len(scores) == scores.contactId.nunique() == known and scores.p_returns.between(0, 1).all()
    returned, ranks = scores.contactId.isin(later.contactId), scores.p_returns.rank()
    n = returned.sum()
    assert (ranks[returned].sum() - n * (n + 1) / 2) / (n * (len(scores) - n)) > 0.72


def test_buyers_without_a_past(spark, scratch_dir):
    _put(spark, scratch_dir, app_orders=[(1, 5, "web", D(2022, 6, 30), None), (2, 6, None, D(2022, 7, 1), None)], app_order_items=[], app_order_promotion_references=[])
    assert _rows(repeat_buyers.repeat_buyer_scores, spark, scratch_dir) == [(5, 0.5)]
