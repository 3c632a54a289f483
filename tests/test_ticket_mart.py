"""The ticket mart on a small database built here, with the awkward cases."""

import datetime
import os
import uuid

from marquee.plans import ticket_reports
from marquee.sources.tables import SCHEMAS

D = datetime.datetime


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))


def build(spark, folder):
    # made-up buyers, tickets and orders for the test
    _write(spark, folder, "app_tickets", [
        (1, 5, -2147483648, "T1", "assigned", D(2021, 8, 1, 19), 10, None, None),
        (2, 1, 1, "T2", "shipped", None, 10, None, None),
        (3, None, None, "T3", "available", None, 10, None, None),
        (4, 2, 2, "T4", "assigned", None, 20, None, None),
        (5, 3, 3, "T5", "shipped", None, 10, None, None),
        (6, 4, 4, None, None, D(2021, 9, 1), 99, None, None),
        (7, -12, 7, "T7", "canceled", D(2021, 9, 1), 10, None, None),
    ])
    _write(spark, folder, "app_order_ticket_references", [
        (1, 101), (2, 102), (4, 104), (5, 105), (6, 106), (7, 107), (7, 108), (7, 108), (9, 101)])
    _write(spark, folder, "app_order_items", [
        (101, 1001, None, 1999), (102, 1002, None, -1999), (104, 1004, None, None), (105, 1005, None, 0),
        (106, 1006, None, 500), (107, 1007, None, 700), (108, 1008, None, 800)])
    _write(spark, folder, "app_orders", [
        (1001, 501, "web", D(2021, 7, 1), "TX1"), (1002, 501, "app", D(2021, 6, 30, 23, 59, 59), "TX2"),
        (1004, None, "Web ", D(2022, 1, 1), None), (1005, 502, None, D(2021, 7, 2), "TX5"),
        (1006, 999, "box_office", D(2021, 8, 1), None), (1007, 503, "web", D(2021, 9, 1), "TX7"),
        (1008, 503, "phone", D(2021, 8, 31), "TX8")])
    _write(spark, folder, "co_contacts", [(501, "ANNA", "Größe"), (502, " Jörg\t", None), (503, "Zoë", "Çelik")])
    _write(spark, folder, "app_order_item_adjustments", [(105, -100), (105, -200), (108, None), (108, 50)])
    _write(spark, folder, "app_order_promotion_references", [(105, 1), (105, 2), (108, 2), (108, 3)])
    _write(spark, folder, "app_promotions", [(1, "code", "a", None), (2, "partner", "b", 7), (3, None, None, None)])
    _write(spark, folder, "ae_shows", [
        (10, 1, "live", 100, D(2021, 9, 1, 20)), (10, 2, "draft", 100, D(2021, 9, 2, 20)),
        (20, 3, "draft", 100, None)])


def test_sales_per_show_and_channel(spark, scratch_dir):
    build(spark, scratch_dir)
    rows = {(r.showId, r.channel): (r.tickets, r.sold, float(r.soldAmount)) for r in
            ticket_reports.channel_sales_by_show(spark, scratch_dir).collect()}
    assert rows == {(10, "web"): (1, 1, 19.99), (10, "app"): (1, 1, -19.99), (10, None): (2, 1, 0.0), (10, "phone"): (1, 0, 0.0),
                    (20, "web"): (1, 1, 0.0), (99, "box_office"): (1, 0, 0.0)}
