"""Lookup joins, daily partition loads and the quarantine split on rows built here."""

import collections
import datetime
import uuid

from pyspark.sql import functions as F

from marquee.operators.joins import attach_role, attach_translation, left_lookup, live_versions
from marquee.plans import revenue, visits
from marquee.sources.tables import SCHEMAS, revenue_text_columns

T0 = datetime.datetime(2022, 7, 1, 23, 50)


def test_translation_has_no_fallback_locale(spark):
    shows = spark.createDataFrame([(1, 10, "live"), (1, 11, "draft"), (2, 20, "live")], "id long, no long, stage string")
    titles = spark.createDataFrame([(10, "de", "Kino"), (11, "de", "Entwurf"), (20, "fr", "Cinéma")],
                                   "showId long, locale string, title string")
    out = attach_translation(live_versions(shows), "no", titles, "showId", "showTitle")
    assert sorted((r.id, r.showTitle) for r in out.collect()) == [(1, "Kino"), (2, None)]


def test_accounts_in_two_roles(spark):
    rows = spark.createDataFrame([(1, 7, 8), (2, None, 7)], "k int, partnerId long, organizerId long")
    accounts = spark.createDataFrame([(7, "Partner AG"), (8, "Veranstalter GmbH")], "id long, name string")
    out = attach_role(attach_role(rows, accounts, "partnerId", "account"), accounts, "organizerId", "organizer")
    assert sorted((r.k, r.accountName, r.organizerName) for r in out.collect()) == [
        (1, "Partner AG", "Veranstalter GmbH"), (2, None, "Partner AG")]


def test_rows_without_a_key_do_not_meet_in_one_task(spark):
    rows = spark.range(4000).select(F.col("id").alias("ticket"), F.when(F.col("id") < 100, F.col("id")).alias("item"))
    items = spark.range(50).select(F.col("id").alias("item"), (F.col("id") * 2).alias("order"))
    conf = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        found = left_lookup(rows, items, "item", "ticket").withColumn("task", F.spark_partition_id()).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert {(r.ticket, r.item, r.order) for r in found} == {(k, k if k < 100 else None, 2 * k if k < 50 else None) for k in range(4000)}
    assert len(found) == 4000 and max(collections.Counter(r.task for r in found).values()) < 1000


def _hits(spark):
    def hit(i, user, minutes):
        ts = T0 + datetime.timedelta(minutes=minutes)
        return (i, user, ts, ts, True, "/p", "s", "m", "r", "c", "de")
    rows = [hit(1, 1, 0), hit(2, 1, 20), hit(3, 2, 30), hit(4, 2, 2000), hit(5, 3, 3000), hit(5, 3, 3000)]
    return spark.createDataFrame(rows, SCHEMAS["web_hits"])


def test_daily_loads_in_any_order_equal_one_range_run(spark, scratch_dir):
    hits = _hits(spark)
    once, daily = f"{scratch_dir}/once", f"{scratch_dir}/daily"
    visits.append_visit_days(hits, "2022-07-01", "2022-07-03", once)
    for day in ["2022-07-03", "2022-07-01", "2022-07-02", "2022-07-01", "2022-07-03"]:
        visits.append_visit_days(hits, day, day, daily)
    a = sorted(map(tuple, visits.read_visit_table(spark, once).collect()))
    b = sorted(map(tuple, visits.read_visit_table(spark, daily).collect()))
    assert a == b
    assert [(str(r[0]), r[8]) for r in a] == [("2022-07-02", 1), ("2022-07-03", 1), ("2022-07-04", 1)]


def test_quarantine_split(spark, scratch_dir):
    columns = revenue_text_columns()

    def row(no, **cells):
        values = {c: "1" for c in columns}
        values["date"] = "2022-07-01 12:00:00"
        values.update(cells)
        return tuple(["wb.xlsx", no] + [values[c] for c in columns])

    raw = spark.createDataFrame([row(2), row(3, total="n/a", date="gestern"), row(3, total="n/a", date="gestern"),
                                 row(4, orderId=" 12 "), row(5, systemFee="")], SCHEMAS["revenue_raw"])
    suffix = uuid.uuid4().hex[:8]
    report = revenue.split_quarantine(raw, f"rev_{suffix}", f"quar_{suffix}", scratch_dir)
    assert sorted((r.rowNo, r.bad_columns) for r in report.collect()) == [(3, ["date", "total"]), (5, ["systemFee"])]
    assert sorted(r.rowNo for r in spark.table(f"rev_{suffix}").collect()) == [2, 4]
    assert spark.table(f"rev_{suffix}").where(F.col("rowNo") == 4).first().orderId == 12
    quarantined = spark.table(f"quar_{suffix}")
    assert quarantined.columns == ["workbook", "rowNo"] + columns
    assert sorted(r.rowNo for r in quarantined.collect()) == [3, 3, 5]
    again = revenue.split_quarantine(raw.where("rowNo = 5"), f"rev_{suffix}", f"quar_{suffix}", scratch_dir)
    assert [r.rowNo for r in again.collect()] == [5] and spark.table(f"quar_{suffix}").count() == 4
