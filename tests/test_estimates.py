"""Approximate queries against the exact figures and their stated error bounds."""

from __future__ import annotations

from support import folder
from plinth.plans import accounts, messages


def test_distinct_ips_within_two_percent(spark, duck):
    exact = duck.execute("SELECT count(DISTINCT ip) FROM logins").fetchall()[0][0]
    est = accounts.approx_distinct_ips(spark, folder()).first().ips
    assert abs(est - exact) <= 0.02 * exact


def test_heavy_hitters_bounds(spark, duck):
    n = duck.execute("SELECT count(*) FROM logins WHERE ip IS NOT NULL").fetchall()[0][0]
    exact = dict(duck.execute("SELECT ip, count(*) FROM logins WHERE ip IS NOT NULL GROUP BY ip").fetchall())
    got = {r.ip: r.logins for r in accounts.approx_top_ips(spark, folder()).collect()}
    assert {ip for ip, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[ip] >= 0.005 * n for ip in got)
    assert all(abs(c - exact[ip]) <= 0.001 * n for ip, c in got.items())


def test_events_per_line_within_two_percent(spark, duck):
    from plinth.plans.messages import DECODED_CTE

    exact = dict(duck.execute(f"WITH {DECODED_CTE} SELECT line, count(DISTINCT event) FROM decoded GROUP BY line").fetchall())
    got = {r.line: r.events for r in messages.approx_distinct_events_per_line(spark, folder()).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.02 * exact[k] for k in exact)


def test_boarding_quantile_ranks(spark, duck):
    from plinth.plans.messages import DECODED_CTE

    rows = duck.execute(
        f"WITH {DECODED_CTE} SELECT line, list(passengerOn ORDER BY passengerOn) FROM "
        "(SELECT DISTINCT value, line, passengerOn FROM decoded) GROUP BY line"
    ).fetchall()
    exact = dict(rows)
    got = {r.line: r for r in messages.approx_boarding_quantiles(spark, folder()).collect()}
    assert set(got) == set(exact)
    for line, values in exact.items():
        n = len(values)
        assert got[line].n == n
        for q, v in ((0.5, got[line].p50), (0.9, got[line].p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks), (line, q, v)
