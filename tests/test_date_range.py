"""Ranges of landed days, and sessions that go on after a report's last day.  All hits are made up for the test."""

import datetime
import glob

from marquee.operators.sessions import first_arrivals, sessionize
from marquee.plans import visits
from marquee.sources.date_range import land_by_day, read_range
from marquee.sources.tables import SCHEMAS

T0 = datetime.datetime(2022, 7, 1, 22, 0)


def _hits(spark, *hits):
    """Hits of (user, minutes after 22:00 of July 1)."""
    rows = [(k, user, T0 + datetime.timedelta(minutes=minutes), T0, True, f"/{k}", "s", "m", "r", "c", "de") for k, (user, minutes) in enumerate(hits)]
    return spark.createDataFrame(rows + rows[:2], SCHEMAS["web_hits"])


def _break_day(folder, day):
    """Replace a day's files by others that can't be read."""
    files = glob.glob(f"{folder}/ts_day={day}/*.parquet")
    assert files
    for name in files:
        with open(name, "wb") as out:
            out.write(b"broken")
        for checksum in glob.glob(f"{name.rpartition('/')[0]}/.*.crc"):
            open(checksum, "wb").close()


def test_only_the_folders_of_the_range_are_read(spark, scratch_dir, capsys):
    landed = land_by_day(_hits(spark, (1, 0), (1, 119.9), (1, 120), (2, 3000), (3, 1560)), "ts", f"{scratch_dir}/hits")
    week = read_range(landed, "ts", ["hit_id", "ts"], "2022-07-02", "2022-07-02")
    week.explain()
    assert "PartitionFilters: [isnotnull(ts_day" in capsys.readouterr().out
    _break_day(f"{scratch_dir}/hits", "2022-07-01")
    _break_day(f"{scratch_dir}/hits", "2022-07-04")
    assert [row["hit_id"] for row in week.collect()] == [2]
    assert week.columns == ["hit_id", "ts"]


def test_sessions_are_followed_while_they_are_open(spark, scratch_dir):
    night = [(1, 25 * k) for k in range(160)]  # three days without a break
    hits = _hits(spark, (2, 0), (2, 30), (2, 115), *night, (3, 119), (3, 149), (3, 179.5), (4, 125), (1, 4600), (5, 6000))
    landed = land_by_day(hits, "ts", f"{scratch_dir}/hits")
    _break_day(f"{scratch_dir}/hits", "2022-07-05")
    found = visits.sessions_between(landed, "2022-07-01", "2022-07-01")
    whole = sessionize(first_arrivals(hits)).where("start_ts < '2022-07-02'").select(*found.columns)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, whole.collect()))
    assert {(row["user_id"], row["hits"]) for row in found.collect()} == {(1, 160), (2, 2), (2, 1), (3, 2)}
