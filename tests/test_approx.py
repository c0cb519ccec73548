"""Approximate summaries checked against exact values within their allowed error."""

import bisect
import os

import pytest

from pitwall import sql
from pitwall.plans import analysis as a
from tests.compare import duck


def _rank_ok(values: list[float], v: float, q: float) -> bool:
    """``v`` is an input value and q n lies within 0.01 n of its rank span:
    between the count of values below it and the count at or below it."""
    n = len(values)
    below, upto = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
    if below == upto:
        return False
    slack = 0.01 * n
    return below - slack <= q * n <= upto + slack


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landing(request, data_root):
    return os.path.join(data_root, request.param)


def test_pit_length_quantiles(spark, landing):
    con = duck(landing)
    exact = {}
    for year, v in con.execute(
            f"SELECT year, pit_length_seconds FROM ({sql.statement('rpt_pit_efficiency')}) "
            "WHERE is_valid_pit_efficiency_event").fetchall():
        exact.setdefault(year, []).append(v)
    rows = a.pit_length_quantiles_approx(spark, landing).collect()
    assert {r.year for r in rows} == set(exact)
    for r in rows:
        values = sorted(exact[r.year])
        assert r.stops == len(values)
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _rank_ok(values, v, q)


def test_degradation_quantiles(spark, landing):
    con = duck(landing)
    exact = {}
    for year, compound, v in con.execute(
            f"SELECT year, compound, slowed_down_by_seconds FROM ({sql.statement('rpt_tyre_degradation')})"
    ).fetchall():
        exact.setdefault((year, compound), []).append(v)
    rows = a.degradation_quantiles_approx(spark, landing).collect()
    assert {(r.year, r.compound) for r in rows} == set(exact)
    for r in rows:
        values = sorted(exact[(r.year, r.compound)])
        assert r.laps == len(values)
        assert _rank_ok(values, r.p50, 0.5) and _rank_ok(values, r.p90, 0.9)


def test_distinct_drivers(spark, landing):
    con = duck(landing)
    exact = {y: (d, t) for y, d, t in con.execute(
        f"SELECT year, count(DISTINCT driver_id), count(DISTINCT team_id) FROM ({sql.statement('stg_results')}) "
        "GROUP BY year").fetchall()}
    rows = a.distinct_drivers_approx(spark, landing).collect()
    assert {r.year for r in rows} == set(exact)
    for r in rows:
        d, t = exact[r.year]
        assert abs(r.drivers - d) <= round(0.05 * d)
        assert abs(r.teams - t) <= round(0.05 * t)
