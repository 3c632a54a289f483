"""Replacement, strict cells, streams over folders of files, and loads of other feeds.  All rows are made up for the test."""

import os

from marquee.functions.dates import parse_local_timestamp
from marquee.functions.numbers import read_double, read_int
from marquee.plans import revenue, titles, visits
from marquee.sources.tables import SCHEMAS, read_table
from marquee.streaming import jobs


def test_line_breaks_are_no_part_of_a_cell(spark):
    cells = spark.createDataFrame([("12\n",), ("12\r",), ("12",)], "c string").select(read_int("c").alias("i"), read_double("c").alias("d"))
    assert [tuple(r) for r in cells.collect()] == [(None, None), (None, None), (12, 12.0)]
    dates = spark.createDataFrame([("2021-07-01 12:00:45\n",), ("2021/07/01 12:00\n",), ("44743.5\n",), ("44743.5",)], "c string")
    assert [r[0] is None for r in dates.select(parse_local_timestamp("c")).collect()] == [True, True, True, False]


def test_an_emptied_day_loses_its_rows(spark, data_root, scratch_dir):
    hits = read_table(spark, f"{data_root}/sf0.001", "web_hits")
    visits.append_visit_days(hits, "2022-06-10", "2022-06-12", scratch_dir)
    full = {r["date"].day for r in visits.read_visit_table(spark, scratch_dir).collect()}
    visits.append_visit_days(hits.where("to_date(ts) != '2022-06-11'").where("to_date(ts) != '2022-06-10'"), "2022-06-11", "2022-06-11", scratch_dir)
    assert full == {11, 12, 13}
    assert {r["date"].day for r in visits.read_visit_table(spark, scratch_dir).collect()} == {11, 13}


def test_streams_read_folders_of_files(spark, data_root, scratch_dir):
    for name in ("web_hits", "revenue_raw"):
        read_table(spark, f"{data_root}/sf0.001", name).repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    for job in (jobs.hits_dedup_stream, jobs.visits_stream, jobs.visits_stream_late_hits, jobs.revenue_workbook_stream):
        file, folder = job(spark, f"{data_root}/sf0.001").count(), job(spark, scratch_dir).count()
        assert file == folder > 0


def test_one_day_export_defaults_to_yesterday(spark, data_root, scratch_dir):
    import datetime
    hits = read_table(spark, f"{data_root}/sf0.001", "web_hits")
    report = visits.export_visits(hits, scratch_dir, owner="shop", today=datetime.date(2022, 6, 11))
    assert {(r["date"].isoformat(), r["owner"]) for r in report.collect()} == {("2022-06-11", "shop")}
    files = [f for f in os.listdir(f"{scratch_dir}/visits_shop_20220610_20220610") if f.startswith("part-")]
    assert len(files) == 1
    visits.export_visits(hits.where("false"), scratch_dir, "2022-01-01", "2022-01-01")
    assert spark.read.text(f"{scratch_dir}/visits_web_20220101_20220101").count() == 1  # the header alone


def test_other_feeds(spark, data_root):
    found = revenue.partner_revenue_ingest(spark, f"{data_root}/sf0.001")
    raw = read_table(spark, f"{data_root}/sf0.001", "partner_revenue_raw")
    assert "adviser" not in found.columns and dict(found.dtypes)["date"] == "string" and found.count() == raw.count()
    assert {r[0] for r in found.select("owner").distinct().collect()} == {"partner"}


def test_four_kinds_of_titles(spark, scratch_dir):
    def put(name, rows):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{scratch_dir}/{name}.parquet")

    put("app_tickets", [(1, 1, 1, "A", "assigned", None, 10, None, 50), (2, 1, 2, "B", "available", None, 11, None, None)])
    put("ae_shows", [(10, 110, "live", 7, None), (10, 111, "draft", 7, None), (11, 112, "live", 8, None)])
    put("ae_events", [(7, 207, None, None)])
    put("app_show_seatmap_sections", [(50, "live", 305, None), (50, "draft", 306, None)])
    put("app_order_ticket_references", [(1, 900)])
    put("app_order_items", [(900, 1, 40, 100)])
    put("ae_translations", [(110, "show", "de", "Film"), (111, "show", "de", "Entwurf"), (207, "event", "fr", "Série"),
                            (305, "section", "de", "VIP Parkplatz"), (40, "tariff", "de", "Normal")])
    rows = {r.ticketId: r for r in titles.translated_titles(spark, scratch_dir).collect()}
    assert (rows[1].sectionTitle, rows[1].showTitle, rows[1].eventTitle, rows[1].tariffTitle) == ("VIP Parkplatz", "Film", None, "Normal")
    assert (rows[2].sectionTitle, rows[2].showTitle, rows[2].eventTitle, rows[2].tariffTitle) == (None,) * 4
    flags = {r["id"]: r for r in titles.parking_section_flags(spark, scratch_dir).collect()}
    assert flags[1]["VIP Parkplatz verkauft"] == 1 and flags[2]["VIP Parkplatz verfügbar"] == 0
    gaps = {(r.kind, r.no): (r.tickets, r.other_titles) for r in titles.missing_german_titles(spark, scratch_dir).collect()}
    assert gaps == {("event", 207): (1, 1), ("show", 112): (1, 0)}
