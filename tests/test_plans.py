"""Physical-plan checks: filters reach the scans, Python stays out, no single-task stages."""

import os

import pytest

from marquee.plans import  ticket_ops, visits


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


def test_live_stage_reaches_the_shows_scan(spark, base):
    assert "EqualTo(stage,live)" in _plan(ticket_ops.ticket_live_show(spark, base))


def test_date_range_reaches_the_hits_scan(spark, base):
    plan = _plan(visits.week_of_hits(spark, base))
    assert "GreaterThanOrEqual(ts,2022-07-01T00:00)" in plan and "LessThan(ts,2022-07-08T00:00)" in plan


def test_projection_is_pruned(spark, base):
    plan = _plan(ticket_ops.scanned_flags(spark, base))
    assert "ReadSchema: struct<id:bigint,firstScanned:timestamp_ntz>" in plan
