"""Streams stopped and restarted over a growing landing folder never lose or repeat rows."""

import datetime
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from marquee.sources.tables import SCHEMAS
from marquee.streaming import hits, revenue

T0 = datetime.datetime(2022, 7, 1, 12, 0)


def _hit(hit_id, user, minutes, delay_minutes):
    ts = T0 + datetime.timedelta(minutes=minutes)
    return (hit_id, user, ts, ts + datetime.timedelta(minutes=delay_minutes), True, "/", "s", "m", "r", "c", "de")


def _land(spark, rows, folder, name):
    spark.createDataFrame(rows, SCHEMAS["web_hits"]).coalesce(1).write.parquet(os.path.join(folder, name))


def test_dedup_stream_restarts_without_repeats(spark, scratch_dir):
    source = f"{scratch_dir}/source"
    os.makedirs(source)
    _land(spark, [_hit(1, 1, 0, 0), _hit(2, 1, 5, 0), _hit(2, 1, 5, 0)], source, "a")
    landed, checkpoint = f"{scratch_dir}/landed", f"{scratch_dir}/ckpt"
    hits.dedup_hits(spark, source + "/*", landed, checkpoint).awaitTermination()
    # a resent copy days later, plus a new hit
    _land(spark, [_hit(1, 1, 0, 3000), _hit(3, 2, 10, 1)], source, "b")
    hits.dedup_hits(spark, source + "/*", landed, checkpoint).awaitTermination()
    hits.dedup_hits(spark, source + "/*", landed, checkpoint).awaitTermination()
    out = hits.read_first_arrivals(spark, landed)
    assert sorted(r.hit_id for r in out.collect()) == [1, 2, 3]
    first = out.where(F.col("hit_id") == 1).first()
    assert first.received == first.ts


def test_live_metrics_follow_late_hits(spark, scratch_dir):
    source = f"{scratch_dir}/source"
    os.makedirs(source)
    _land(spark, [_hit(1, 1, 0, 0), _hit(2, 1, 50, 0)], source, "a")
    work = [f"{scratch_dir}/state", f"{scratch_dir}/ckpt"]
    hits.live_visit_metrics(spark, source + "/*", *work).awaitTermination()
    assert hits.read_visit_metrics(spark, work[0]).first().sessions == 2
    # a late hit bridges the two sessions
    _land(spark, [_hit(3, 1, 25, 2000)], source, "b")
    hits.live_visit_metrics(spark, source + "/*", *work).awaitTermination()
    assert [r.sessions for r in hits.read_visit_metrics(spark, work[0]).collect()] == [1]
    # a session before midnight swallows the next day's only session: that day's row disappears
    _land(spark, [_hit(10, 7, 700, 0), _hit(11, 7, 760, 0)], source, "c")
    hits.live_visit_metrics(spark, source + "/*", *work).awaitTermination()
    rows = sorted((str(r.date), r.users, r.sessions) for r in hits.read_visit_metrics(spark, work[0]).collect())
    assert rows == [("2022-07-01", 2, 2), ("2022-07-02", 1, 1)]
    _land(spark, [_hit(12, 7, 730, 900)], source, "d")  # 00:10, exactly 30 minutes from both neighbours
    hits.live_visit_metrics(spark, source + "/*", *work).awaitTermination()
    rows = sorted((str(r.date), r.users, r.sessions) for r in hits.read_visit_metrics(spark, work[0]).collect())
    assert rows == [("2022-07-01", 2, 2)]


def test_sessions_of_a_batch_are_built_once(spark, scratch_dir, monkeypatch):
    built, sessionize = spark.sparkContext.accumulator(0), hits.sessionize

    def counted(*args):
        def run(batches):
            for batch in batches:
                built.add(batch.num_rows)
                yield batch
        found = sessionize(*args)
        return found.mapInArrow(run, found.schema)

    monkeypatch.setattr(hits, "sessionize", counted)
    source = f"{scratch_dir}/source"
    os.makedirs(source)
    _land(spark, [_hit(k, k, 0, 0) for k in range(20)], source, "a")
    hits.live_visit_metrics(spark, source + "/*", f"{scratch_dir}/state", f"{scratch_dir}/ckpt").awaitTermination()
    assert hits.read_visit_metrics(spark, f"{scratch_dir}/state").first().sessions == 20
    assert built.value == 20


def test_late_hit_monitor(spark, scratch_dir):
    source = f"{scratch_dir}/source"
    os.makedirs(source)
    _land(spark, [_hit(1, 1, 0, 0.5), _hit(2, 1, 5, 120)], source, "a")
    work = [f"{scratch_dir}/landed", f"{scratch_dir}/report", f"{scratch_dir}/ckpt"]
    hits.late_hit_monitor(spark, source + "/*", *work).awaitTermination()
    _land(spark, [_hit(2, 1, 5, 500), _hit(4, 2, 6, 0)], source, "b")
    hits.late_hit_monitor(spark, source + "/*", *work).awaitTermination()
    row = hits.read_delay_report(spark, work[1]).first()
    assert (row.hits, row.late, row.max_delay_s) == (3, 1, 7200)


def test_revenue_stream_exactly_once(spark, scratch_dir):
    source = f"{scratch_dir}/source"
    os.makedirs(source)
    cols = SCHEMAS["revenue_raw"]
    n = len(cols.split(","))
    row = lambda no: tuple(["wb.xlsx", no] + ["1"] * (n - 2))
    spark.createDataFrame([row(2), row(2)], cols).write.parquet(f"{source}/a")
    table, checkpoint = f"{scratch_dir}/table", f"{scratch_dir}/ckpt"
    revenue.revenue_stream(spark, source + "/*", table, checkpoint).awaitTermination()
    spark.createDataFrame([row(3)], cols).write.parquet(f"{source}/b")
    revenue.revenue_stream(spark, source + "/*", table, checkpoint).awaitTermination()
    out = spark.read.parquet(table)
    assert sorted(r.rowNo for r in out.collect()) == [2, 2, 3]


def test_live_metrics_over_many_batches_equal_batch_report(spark, data_root, scratch_dir):
    from compare import assert_same
    from marquee.plans import visits
    from marquee.sources.tables import read_table

    for folder in ("sf0.001", "odd"):
        base = os.path.join(data_root, folder)
        source = f"{scratch_dir}/{folder}/source"
        all_hits = read_table(spark, base, "web_hits")
        # six landing files in arrival order (a global window is fine on these few rows)
        ordered = all_hits.withColumn("_part", F.ntile(6).over(Window.orderBy("received", "hit_id")))
        for part in range(1, 7):
            ordered.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(f"{source}/{part:02d}")
        work = f"{scratch_dir}/{folder}/state"
        hits.live_visit_metrics(spark, source + "/*", work, f"{scratch_dir}/{folder}/ckpt",
                                files_per_trigger=1).awaitTermination()
        report = hits.read_visit_metrics(spark, work).select(*visits.REPORT_COLUMNS)
        assert_same(report, base, visits.VISITS_METRICS_SQL)
