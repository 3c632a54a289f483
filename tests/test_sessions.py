"""Sessions against a brute-force version on hits built here."""

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marquee.operators.sessions import sessionize

BASE = datetime.datetime(2022, 7, 1, 22, 0)
SCHEMA = ("user_id bigint, ts timestamp_ntz, hit_id bigint, is_pageview boolean, pagePath string, "
          "source string, medium string, region string, city string, country string")


def brute_force(hits, gap=datetime.timedelta(minutes=30)):
    sessions = []
    by_user = {}
    for h in hits:
        by_user.setdefault(h[0], []).append(h)
    for user, rows in by_user.items():
        rows.sort(key=lambda h: (h[1], h[2]))
        current = None
        for h in rows:
            if current is None or h[1] - current["last"] > gap:
                current = {"user": user, "start": h[1], "hit": h[2], "page": h[4], "hits": 0, "views": 0, "last": h[1]}
                sessions.append(current)
            current["hits"] += 1
            current["views"] += int(h[3])
            current["last"] = h[1]
    return sorted((s["user"], s["start"], s["hit"], s["page"], s["hits"], s["views"]) for s in sessions)


def run(spark, hits):
    df = spark.createDataFrame(hits, SCHEMA)
    rows = sessionize(df).select("user_id", "start_ts", "start_hit_id", "pagePath", "hits", "pageviews").collect()
    return sorted(tuple(r) for r in rows)


def hit(user, minutes, hit_id, page="/", view=True):
    return (user, BASE + datetime.timedelta(minutes=minutes), hit_id, view, page, "s", "m", "r", "c", "de")


def test_gap_of_exactly_thirty_minutes_stays(spark):
    hits = [hit(1, 0, 1), hit(1, 30, 2), hit(1, 60.001, 3, "/b")]
    assert run(spark, hits) == brute_force(hits)
    assert len(run(spark, hits)) == 2


def test_sessions_cross_midnight_and_chain_over_days(spark):
    hits = [hit(1, 100 + 25 * i, 10 + i) for i in range(200)] + [hit(2, 115, 1), hit(2, 170, 2)]
    assert run(spark, hits) == brute_force(hits)


def test_equal_times_ordered_by_hit_id(spark):
    hits = [hit(1, 0, 5, "/x"), hit(1, 0, 3, "/y"), hit(1, 500, 4)]
    got = run(spark, hits)
    assert got == brute_force(hits)
    assert got[0][3] == "/y"


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(1, 3), st.floats(0, 4000, allow_nan=False), st.booleans()),
                min_size=1, max_size=60))
def test_matches_brute_force(spark, raw):
    hits = [hit(u, round(m, 3), i, f"/{i % 4}", v) for i, (u, m, v) in enumerate(raw)]
    assert run(spark, hits) == brute_force(hits)
