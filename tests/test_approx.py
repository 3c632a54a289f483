"""Sketch-based reports stay within their stated error of the exact answers."""

import os

from compare import duckdb_rows
from marquee.plans import ticket_reports


def _base(data_root):
    return os.path.join(data_root, "sf0.01")


def test_buyers_per_show_within_three_percent(spark, data_root):
    base = _base(data_root)
    _, exact = duckdb_rows(base, """
        SELECT t.showId, count(DISTINCT o.contactId) FROM app_tickets t
        JOIN app_order_ticket_references r ON r.ticketId = t.id JOIN app_order_items i ON i.no = r.orderItemId
        JOIN app_orders o ON o.no = i.orderId WHERE o.contactId IS NOT NULL GROUP BY 1""")
    got = {r.showId: r.buyers_est for r in ticket_reports.approx_contacts_per_show(spark, base).collect()}
    assert set(got) == {k for k, _ in exact}
    assert all(abs(got[k] - n) <= 0.03 * n for k, n in exact)


def test_daily_users_within_two_percent(spark, data_root):
    base = _base(data_root)
    _, exact = duckdb_rows(base, "SELECT CAST(ts AS DATE), count(DISTINCT user_id), count(DISTINCT hit_id) FROM web_hits GROUP BY 1")
    got = {r.date: (r.users_est, r.hits) for r in ticket_reports.approx_daily_users(spark, base).collect()}
    assert len(got) == len(exact)
    for day, users, hits in exact:
        assert abs(got[day][0] - users) <= 0.02 * users and got[day][1] == hits


def test_amount_quantiles_rank_error(spark, data_root):
    base = _base(data_root)
    _, values = duckdb_rows(base, "SELECT singleAmount FROM app_order_items WHERE singleAmount IS NOT NULL ORDER BY 1")
    values = [v for (v,) in values]
    n = len(values)
    rows = ticket_reports.approx_order_amount_quantiles(spark, base).orderBy("q").collect()
    assert [r.q for r in rows] == [0.25, 0.5, 0.75, 0.99]
    assert [r.value for r in rows] == sorted(r.value for r in rows)
    for r in rows:
        lo = sum(1 for v in values if v < r.value)
        hi = sum(1 for v in values if v <= r.value)
        target = r.q * n
        assert lo - 0.001 * n <= target <= hi + 0.001 * n


def test_scan_lead_quantiles_rank_error(spark, data_root):
    base = _base(data_root)
    _, leads = duckdb_rows(base, """
        WITH live AS (SELECT id, startDate FROM ae_shows WHERE stage = 'live' AND startDate IS NOT NULL
                      QUALIFY row_number() OVER (PARTITION BY id ORDER BY no) = 1)
        SELECT t.showId, date_diff('microsecond', t.firstScanned, l.startDate) / 60000000.0
        FROM app_tickets t JOIN live l ON l.id = t.showId WHERE t.firstScanned IS NOT NULL""")
    by_show = {}
    for show, lead in leads:
        by_show.setdefault(show, []).append(lead)
    rows = ticket_reports.scan_lead_time_quantiles(spark, base).collect()
    assert {r.showId for r in rows} == set(by_show)
    for r in rows:
        values = sorted(by_show[r.showId])
        assert r.scans == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            lo = sum(1 for v in values if v < got - 1e-9)
            hi = sum(1 for v in values if v <= got + 1e-9)
            assert lo - 0.01 * len(values) - 1 <= q * len(values) <= hi + 0.01 * len(values) + 1
